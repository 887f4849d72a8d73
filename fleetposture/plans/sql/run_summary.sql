-- uses: active_personnel, devices_by_run, scoped_devices, device_sync
SELECT 'users_read' AS metric, count(*) AS total FROM directory_users
UNION ALL SELECT 'users_active', count(*) FROM active_personnel
UNION ALL SELECT 'devices_pulled', count(*) FROM devices_by_run WHERE run = 'full'
UNION ALL SELECT 'devices_dropped_prefix', count(*) FROM devices_by_run WHERE run = 'full' AND NOT prefixed
UNION ALL SELECT 'devices_unmatched', count(*) - count(DISTINCT CASE
    WHEN device_seq IN (SELECT device_seq FROM device_sync) THEN coalesce('id ' || resource_id, 'name ' || device_name)
END) FROM scoped_devices
UNION ALL SELECT 'records_assembled', count(*) FROM device_sync
UNION ALL SELECT 'records_valid', count(*) FROM device_sync WHERE rejection_reason IS NULL
UNION ALL SELECT rejection_reason, count(device_seq)
FROM unnest(['missing_personnelId', 'empty_applist', 'missing_externalId', 'duplicate_externalId'])
    AS reasons(rejection_reason)
LEFT JOIN device_sync USING (rejection_reason)
GROUP BY rejection_reason
