-- uses: lock_readings
SELECT
    d.row_seq AS device_seq, d.resource_id, locks AS enabled,
    CASE
        WHEN lock_time IS NOT NULL THEN 'ScreenLock delay is ' || lock_time || ' minutes'
        WHEN locks THEN 'Enabled'
        WHEN NOT locks THEN 'Disabled'
    END AS explanation,
    lock_time
FROM devices AS d
LEFT JOIN (SELECT DISTINCT ON (resource_id) * FROM lock_readings ORDER BY row_seq DESC) USING (resource_id)
