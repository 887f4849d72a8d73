SELECT row_seq, nullif(nullif(nullif(COLUMNS(* EXCLUDE (row_seq, __loaded_at)), 'null'), 'NULL'), 'Null')
FROM directory_users
