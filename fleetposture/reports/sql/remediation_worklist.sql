-- uses: records_by_run
SELECT
    externalId AS external_id, control, personnelId AS personnel_id, alias, detail,
    (count(*) OVER (PARTITION BY externalId))::INTEGER AS failed_controls
FROM (
    SELECT
        externalId, personnelId, alias,
        unnest(['antivirus', 'auto_update', 'password_manager', 'encryption', 'screen_lock', 'firewall']) AS control,
        unnest([
            antivirusEnabled, autoUpdateEnabled, passwordManagerEnabled,
            encryptionEnabled, screenLockEnabled, firewallEnabled
        ]) AS enabled,
        unnest([
            NULL, autoUpdateExplanation, NULL,
            encryptionExplanation.bootPartitionEncryptionDetails.partitionName,
            screenLockExplanation, firewallExplanation
        ]) AS detail
    FROM records_by_run
    WHERE run = 'full' AND rejection_reason IS NULL
)
WHERE NOT enabled
