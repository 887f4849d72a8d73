SELECT * EXCLUDE (__loaded_at) FROM directory_users
