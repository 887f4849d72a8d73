-- uses: active_personnel, device_sync
SELECT
    email,
    count(DISTINCT user_seq) AS accounts,
    count(device_seq) - count(rejection_reason) AS valid_records,
    count(rejection_reason) AS rejected_records,
    count(*) FILTER (rejection_reason IS NULL AND list_contains(flags, false)) AS failing_records,
    CASE
        WHEN count(device_seq) = 0 THEN 'no_device'
        WHEN failing_records > 0 THEN 'failing'
        WHEN rejected_records > 0 OR min(list_count(flags)) < 5 THEN 'incomplete'
        ELSE 'passing'
    END AS verdict
FROM active_personnel
LEFT JOIN (
    SELECT
        *,
        [antivirus_enabled, auto_update_enabled, password_manager_enabled, encryption_enabled, screen_lock_enabled]
            AS flags
    FROM device_sync
) USING (user_seq)
GROUP BY email
