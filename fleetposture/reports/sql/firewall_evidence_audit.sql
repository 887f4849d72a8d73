-- uses: firewall_signal, clean_firewalls, product_states
SELECT
    enabled AS service_enabled, coalesce(verdict, 'NONE') AS product_verdict,
    count(*) AS device_rows, count(*) / (SELECT count(*) FROM devices) AS share
FROM firewall_signal
LEFT JOIN (
    SELECT resource_id, CASE
        WHEN count(*) FILTER (decoded = 'ENABLED') > 0 THEN 'ENABLED'
        WHEN count(*) FILTER (decoded = 'DISABLED') = count(*) THEN 'DISABLED'
        ELSE 'UNKNOWN'
    END AS verdict
    FROM (SELECT DISTINCT ON (resource_id, coalesce(display_name0, '')) * FROM clean_firewalls ORDER BY row_seq DESC)
    LEFT JOIN product_states USING (product_state0)
    GROUP BY resource_id
) USING (resource_id)
GROUP BY service_enabled, product_verdict
