-- uses: addressed_users
SELECT row_seq AS user_seq, 'email:' || address AS personnel_id FROM addressed_users
