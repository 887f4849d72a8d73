-- uses: inventory_rows
SELECT
    row_seq AS device_seq, resource_id, last_scan, silence // 86400000000 AS days_silent,
    coalesce(tables_reporting, 0)::INTEGER AS tables_reporting
FROM devices
LEFT JOIN (
    SELECT
        resource_id, max(scanned_at) AS last_scan, count(DISTINCT table_name) AS tables_reporting,
        epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(max(scanned_at)) AS silence
    FROM inventory_rows
    GROUP BY resource_id
) USING (resource_id)
WHERE silence IS NULL OR silence > 30 * 86400000000
