WITH cutoff AS (
    SELECT TIMESTAMPTZ '2025-03-01 00:00:00+00'
), earlier AS MATERIALIZED (
    WITH directory_users AS (FROM directory_users WHERE __loaded_at < (FROM cutoff)),
        devices AS (FROM devices WHERE __loaded_at < (FROM cutoff)),
        installed_software AS (FROM installed_software WHERE __loaded_at < (FROM cutoff)),
        windows_update AS (FROM windows_update WHERE __loaded_at < (FROM cutoff)),
        antivirus_product AS (FROM antivirus_product WHERE __loaded_at < (FROM cutoff)),
        bitlocker AS (FROM bitlocker WHERE __loaded_at < (FROM cutoff)),
        screensaver AS (FROM screensaver WHERE __loaded_at < (FROM cutoff)),
        device_services AS (FROM device_services WHERE __loaded_at < (FROM cutoff)),
        network_adapter AS (FROM network_adapter WHERE __loaded_at < (FROM cutoff))
    FROM ({{valid_records}})
), later AS MATERIALIZED (
    {{valid_records}}
), register AS (
    SELECT *, 'retained' AS change FROM earlier ANTI JOIN later USING (externalId)
    UNION ALL
    SELECT later.*, CASE
        WHEN earlier.externalId IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM later THEN 'updated'
        ELSE 'unchanged'
    END
    FROM later LEFT JOIN earlier ON earlier.externalId = later.externalId
)
SELECT
    externalId AS external_id, personnelId AS personnel_id, alias,
    antivirusEnabled AS antivirus_enabled,
    autoUpdateEnabled AS auto_update_enabled,
    passwordManagerEnabled AS password_manager_enabled,
    encryptionEnabled AS encryption_enabled,
    screenLockEnabled AS screen_lock_enabled,
    firewallEnabled AS firewall_enabled,
    len(appList) AS app_count,
    change
FROM register
