-- uses: pairs_by_run, device_identity, app_list, windows_services, antivirus_signal, password_manager_signal
-- uses: auto_update_signal, firewall_signal, encryption_signal, screen_lock_signal
-- The gated record of every pair of each kind of run, without overrides.
WITH records AS (
    SELECT
        pair.run, pair.user_seq, device_seq,
        'email:' || pair.address AS personnelId,
        device.serial_number AS serialNumber,
        device.alias,
        device.external_id AS externalId,
        device.model,
        device.mac_address AS macAddress,
        device.platform_name AS platformName,
        device.platform_version AS platformVersion,
        antivirus.enabled AS antivirusEnabled,
        {'antivirusApps': antivirus.apps} AS antivirusExplanation,
        coalesce(apps.entries, []) AS appList,
        []::VARCHAR[] AS browserExtensions,
        updates.enabled AS autoUpdateEnabled,
        updates.explanation AS autoUpdateExplanation,
        firewall.enabled AS firewallEnabled,
        firewall.explanation AS firewallExplanation,
        disk.enabled AS encryptionEnabled,
        CASE WHEN disk.enabled IS NOT NULL THEN {'bootPartitionEncryptionDetails': {
            'partitionFileVault2Percent': disk.percentage,
            'partitionFileVault2State': disk.state,
            'partitionName': disk.drive
        }} END AS encryptionExplanation,
        screen.enabled AS screenLockEnabled,
        screen.explanation AS screenLockExplanation,
        screen.lock_time AS screenLockTime,
        passwords.enabled AS passwordManagerEnabled,
        {'passwordManagerApps': passwords.apps} AS passwordManagerExplanation,
        windows_services.services AS windowsServices
    FROM pairs_by_run AS pair
    JOIN device_identity AS device USING (device_seq)
    JOIN antivirus_signal AS antivirus USING (device_seq)
    JOIN auto_update_signal AS updates USING (device_seq)
    JOIN firewall_signal AS firewall USING (device_seq)
    JOIN encryption_signal AS disk USING (device_seq)
    JOIN screen_lock_signal AS screen USING (device_seq)
    JOIN password_manager_signal AS passwords USING (device_seq)
    JOIN windows_services USING (device_seq)
    LEFT JOIN (
        SELECT resource_id, list(struct_pack(name, version, description) ORDER BY position) AS entries
        FROM app_list
        GROUP BY resource_id
    ) AS apps ON apps.resource_id = pair.resource_id
), judged AS (
    SELECT *, CASE
        WHEN personnelId IS NULL THEN 'missing_personnelId'
        WHEN len(appList) = 0 THEN 'empty_applist'
        WHEN externalId IS NULL OR externalId = 'None' THEN 'missing_externalId'
    END AS fault
    FROM records
)
SELECT * EXCLUDE (fault), CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN count(*) OVER (PARTITION BY run, fault, externalId) > 1 THEN 'duplicate_externalId'
END AS rejection_reason
FROM judged
