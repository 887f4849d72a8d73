-- uses: update_readings
SELECT DISTINCT ON (resource_id)
    resource_id, row_seq AS last_seq, scanned_at, setting = '4' AS enabled, meaning AS explanation
FROM update_readings
WHERE resource_id IS NOT NULL
ORDER BY row_seq DESC
