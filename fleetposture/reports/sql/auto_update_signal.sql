-- uses: update_readings, whitespace
SELECT
    d.row_seq AS device_seq, d.resource_id,
    NOT blocked AND coalesce(setting = '4', false) AS enabled,
    CASE WHEN blocked THEN 'Windows Update disabled by policy' ELSE coalesce(meaning, 'Unknown') END AS explanation
FROM (
    SELECT *, coalesce(
        lower(trim(disable_windows_update_access, (FROM whitespace))) IN ('true', '1', 't', 'yes')
            OR lower(trim(do_not_connect_to_wu_locations, (FROM whitespace))) IN ('true', '1', 't', 'yes'),
        false
    ) AS blocked
    FROM devices
) AS d
LEFT JOIN (SELECT DISTINCT ON (resource_id) * FROM update_readings ORDER BY row_seq DESC) USING (resource_id)
