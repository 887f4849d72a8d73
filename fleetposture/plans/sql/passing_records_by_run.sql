-- uses: records_by_run
SELECT * REPLACE (
    true AS antivirusEnabled,
    {'antivirusApps': ['Test Mode']} AS antivirusExplanation,
    true AS autoUpdateEnabled,
    'Auto download and install' AS autoUpdateExplanation,
    true AS encryptionEnabled,
    {'bootPartitionEncryptionDetails': {
        'partitionFileVault2Percent': 100::BIGINT, 'partitionFileVault2State': 'ENCRYPTED', 'partitionName': 'C:'
    }} AS encryptionExplanation,
    true AS screenLockEnabled,
    'ScreenLock delay is 15 minutes' AS screenLockExplanation,
    15::BIGINT AS screenLockTime,
    true AS passwordManagerEnabled,
    {'passwordManagerApps': ['Test Mode']} AS passwordManagerExplanation
)
FROM records_by_run
