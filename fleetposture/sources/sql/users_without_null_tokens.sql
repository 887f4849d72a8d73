-- uses: clean_users
SELECT clean_users.*, __loaded_at FROM clean_users JOIN directory_users USING (row_seq)
