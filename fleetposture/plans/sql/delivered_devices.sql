-- uses: device_sync
SELECT external_id, * EXCLUDE (user_seq, device_seq, external_id, rejection_reason)
FROM device_sync
WHERE rejection_reason IS NULL
