-- uses: device_sync, clean_devices, clean_services, security_software, antivirus_sightings, auto_update_signal
-- uses: inventory_rows
WITH records AS (
    SELECT r.*, d.resource_id
    FROM device_sync AS r JOIN clean_devices AS d ON d.row_seq = r.device_seq
    WHERE rejection_reason IS NULL
),
-- Of the rows that can decide a control, the one with the lowest precedence does.
by_id (resource_id, control, precedence, source_table, source_seq) AS (
    SELECT resource_id, signature_list, 1, 'installed_software', min(row_seq) FROM security_software GROUP BY 1, 2
    UNION ALL SELECT resource_id, 'antivirus', 3, 'antivirus_product', min(row_seq) FROM antivirus_product GROUP BY 1
    UNION ALL SELECT resource_id, 'auto_update', 3, 'windows_update', max(row_seq) FROM windows_update GROUP BY 1
    UNION ALL SELECT resource_id, 'encryption', 1, 'bitlocker', max(row_seq) FROM bitlocker GROUP BY 1
    UNION ALL SELECT resource_id, 'screen_lock', 1, 'screensaver', max(row_seq) FROM screensaver GROUP BY 1
    UNION ALL SELECT resource_id, 'firewall', 1, 'device_services', min(row_seq) FROM clean_services
    WHERE contains(lower(name), 'mpssvc') OR contains(lower(name), 'windows firewall') GROUP BY 1
),
grounds AS (
    SELECT device_seq, control, precedence, source_table, source_seq FROM records JOIN by_id USING (resource_id)
    UNION ALL SELECT device_seq, 'antivirus', 2, 'devices', device_seq FROM antivirus_sightings WHERE source = 'sensor'
    UNION ALL SELECT device_seq, 'auto_update', 2, 'devices', device_seq FROM auto_update_signal
    WHERE explanation = 'Windows Update disabled by policy'
),
times (source_table, source_seq, scanned_at, loaded_at) AS (
    SELECT table_name, row_seq, scanned_at, __loaded_at FROM inventory_rows
    UNION SELECT 'devices', row_seq, NULL, __loaded_at FROM devices
)
SELECT external_id, control, personnel_id, enabled, source_table, source_seq, scanned_at, loaded_at
FROM (
    SELECT
        device_seq, external_id, personnel_id,
        unnest(['antivirus', 'auto_update', 'password_manager', 'encryption', 'screen_lock', 'firewall']) AS control,
        unnest([
            antivirus_enabled, auto_update_enabled, password_manager_enabled,
            encryption_enabled, screen_lock_enabled, firewall_enabled
        ]) AS enabled
    FROM records
)
LEFT JOIN (SELECT DISTINCT ON (device_seq, control) * FROM grounds ORDER BY precedence) USING (device_seq, control)
LEFT JOIN times USING (source_table, source_seq)
