-- uses: inventory_rows, inventory_tables, scoped_devices
SELECT
    table_name AS label,
    table_name IN ('windows_update', 'installed_software') AS required,
    CASE WHEN count(row_seq) = 0 THEN 'empty' ELSE 'loaded' END AS state,
    count(row_seq) AS row_count,
    count(DISTINCT resource_id) AS device_count
FROM inventory_tables
LEFT JOIN (FROM inventory_rows WHERE resource_id IN (SELECT resource_id FROM scoped_devices)) USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'browser_extensions', false, 'absent', NULL, NULL
