-- uses: drive_readings
SELECT
    d.row_seq AS device_seq, d.resource_id, encrypted AS enabled, percentage,
    CASE WHEN encrypted THEN 'ENCRYPTED' WHEN NOT encrypted THEN 'DECRYPTED' END AS state, drive
FROM devices AS d
LEFT JOIN (SELECT DISTINCT ON (resource_id) * FROM drive_readings ORDER BY row_seq DESC) USING (resource_id)
