-- uses: clean_antivirus, product_states, antivirus_sightings
SELECT
    row_seq AS device_seq, resource_id, products,
    row_seq IN (SELECT device_seq FROM antivirus_sightings WHERE source = 'software') AS by_software,
    row_seq IN (SELECT device_seq FROM antivirus_sightings WHERE source = 'sensor') AS by_sensor
FROM devices
JOIN (
    SELECT resource_id, count(*) AS products
    FROM (SELECT DISTINCT ON (resource_id, coalesce(display_name0, '')) * FROM clean_antivirus ORDER BY row_seq DESC)
    LEFT JOIN product_states USING (product_state0)
    GROUP BY resource_id
    HAVING count(*) FILTER (decoded = 'DISABLED') = count(*)
) USING (resource_id)
