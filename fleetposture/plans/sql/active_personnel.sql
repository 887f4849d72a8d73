-- uses: addressed_users, current_statuses
SELECT row_seq AS user_seq, user_name0 AS user_name, email, status
FROM addressed_users JOIN current_statuses USING (email)
