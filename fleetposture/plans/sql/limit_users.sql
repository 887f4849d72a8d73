-- uses: addressed_users
SELECT row_seq AS user_seq, user_name0 AS user_name, address AS email FROM addressed_users ORDER BY row_seq LIMIT 1000
