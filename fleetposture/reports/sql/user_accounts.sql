-- uses: addressed_users, whitespace
SELECT
    row_seq AS user_seq, email,
    lower(trim(user_name0, (FROM whitespace))) AS account,
    lower(trim(coalesce(windows_nt_domain0, ''), (FROM whitespace))) AS realm
FROM addressed_users
WHERE trim(user_name0, (FROM whitespace)) <> ''
