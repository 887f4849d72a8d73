-- uses: clean_devices, clean_screensavers, whitespace
SELECT *, coalesce(lower(trim(value, (FROM whitespace))) IN ('true', '1', 't', 'yes'), false) AS is_true
FROM (
    SELECT 'devices', 'disable_windows_update_access', disable_windows_update_access, count(*)
    FROM clean_devices GROUP BY 3
    UNION ALL
    SELECT 'devices', 'do_not_connect_to_wu_locations', do_not_connect_to_wu_locations, count(*)
    FROM clean_devices GROUP BY 3
    UNION ALL
    SELECT 'screensaver', 'isenabled', isenabled, count(*) FROM clean_screensavers GROUP BY 3
    UNION ALL
    SELECT 'screensaver', 'issecure', issecure, count(*) FROM clean_screensavers GROUP BY 3
) AS counted(table_name, column_name, value, row_count)
