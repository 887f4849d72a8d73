-- uses: device_sync, match_users_devices
SELECT user_seq, device_seq, resource_id, personnel_id, external_id
FROM device_sync JOIN match_users_devices USING (user_seq, device_seq)
WHERE rejection_reason = 'empty_applist'
