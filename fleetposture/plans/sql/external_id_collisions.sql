-- uses: device_sync, match_users_devices
SELECT
    external_id,
    count(*) AS record_count,
    count(DISTINCT resource_id) AS device_count,
    count(DISTINCT personnel_id) AS person_count,
    min(device_seq) AS first_device_seq
FROM device_sync JOIN match_users_devices USING (user_seq, device_seq)
WHERE rejection_reason = 'duplicate_externalId'
GROUP BY external_id
