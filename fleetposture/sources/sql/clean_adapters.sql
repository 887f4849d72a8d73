SELECT
    row_seq, resource_id,
    nullif(nullif(nullif(COLUMNS(* EXCLUDE (row_seq, resource_id, scanned_at, __loaded_at)), 'null'), 'NULL'), 'Null'),
    scanned_at
FROM network_adapter
