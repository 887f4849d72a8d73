SELECT row_seq, resource_id, nullif(nullif(nullif(auoptions0, 'null'), 'NULL'), 'Null') AS auoptions0, scanned_at
FROM windows_update
