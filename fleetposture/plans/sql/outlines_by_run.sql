-- uses: records_by_run
SELECT
    run, user_seq, device_seq, personnelId AS personnel_id, externalId AS external_id, alias,
    antivirusEnabled AS antivirus_enabled,
    autoUpdateEnabled AS auto_update_enabled,
    passwordManagerEnabled AS password_manager_enabled,
    encryptionEnabled AS encryption_enabled,
    screenLockEnabled AS screen_lock_enabled,
    firewallEnabled AS firewall_enabled,
    len(appList) AS app_count,
    rejection_reason
FROM records_by_run
