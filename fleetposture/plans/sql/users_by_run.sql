-- uses: addressed_users, current_statuses
-- The users that each kind of run keeps.
SELECT 'full' AS run, * FROM addressed_users WHERE email IN (SELECT email FROM current_statuses)
UNION ALL
SELECT 'offline', * FROM addressed_users
UNION ALL
SELECT 'sandbox', * FROM addressed_users
WHERE replace(email, '@example.com', '@sandbox.example.com') IN (SELECT email FROM current_statuses)
UNION ALL
SELECT 'pilot', * FROM (FROM addressed_users ORDER BY row_seq LIMIT 1000)
WHERE email IN (SELECT email FROM current_statuses)
