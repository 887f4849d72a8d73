-- uses: users_by_run, devices_by_run, whitespace
-- Both ways of pairing, before a machine name takes priority over the account.
SELECT u.run, u.row_seq AS user_seq, d.row_seq AS device_seq, d.resource_id, u.address, 'machine_name' AS matched_by
FROM users_by_run AS u
JOIN devices_by_run AS d ON d.run = u.run AND d.prefixed AND d.device_name = u.netbios_name0
QUALIFY d.row_seq = max(d.row_seq) OVER (PARTITION BY u.run, u.row_seq)
UNION ALL
SELECT run, u.row_seq, d.row_seq, d.resource_id, u.address, 'account'
FROM (
    SELECT
        *,
        nullif(lower(trim(user_name0, (FROM whitespace))), '') AS account,
        lower(trim(coalesce(windows_nt_domain0, ''), (FROM whitespace))) AS realm
    FROM users_by_run
) AS u
JOIN (
    SELECT
        *,
        lower(trim(user_name0, (FROM whitespace))) AS account,
        lower(trim(coalesce(user_domain0, ''), (FROM whitespace))) AS realm
    FROM devices_by_run
    WHERE prefixed
) AS d USING (run, account, realm)
