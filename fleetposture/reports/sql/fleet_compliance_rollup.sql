-- uses: device_sync, device_identity, clean_users
SELECT
    CASE grouping(department, platform_name) WHEN 0 THEN 'platform' WHEN 1 THEN 'department' ELSE 'all' END AS grain,
    department, platform_name,
    count(*) AS records,
    count(*) FILTER (antivirus_enabled) AS antivirus_pass,
    count(*) FILTER (auto_update_enabled) AS auto_update_pass,
    count(*) FILTER (password_manager_enabled) AS password_manager_pass,
    count(*) FILTER (encryption_enabled) AS encryption_pass,
    count(*) FILTER (screen_lock_enabled) AS screen_lock_pass,
    count(*) FILTER (flags IS NOT DISTINCT FROM [true, true, true, true, true]) AS all_pass,
    count(*) FILTER (list_contains(flags, false)) AS any_fail,
    all_pass / records AS pass_rate
FROM (
    SELECT
        s.*, platform_name,
        coalesce(nullif(department0, ''), 'Unknown') AS department,
        [antivirus_enabled, auto_update_enabled, password_manager_enabled, encryption_enabled, screen_lock_enabled]
            AS flags
    FROM device_sync AS s JOIN device_identity USING (device_seq) JOIN clean_users ON row_seq = user_seq
    WHERE rejection_reason IS NULL
)
GROUP BY ROLLUP (department, platform_name)
HAVING count(*) > 0
