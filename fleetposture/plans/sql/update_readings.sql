-- uses: update_options, whitespace
SELECT DISTINCT
    row_seq, resource_id, scanned_at, coalesce(code, 'Unknown') AS setting, coalesce(meaning, 'Unknown') AS meaning
FROM (SELECT *, trim(auoptions0, (FROM whitespace)) AS stripped FROM windows_update)
LEFT JOIN update_options ON code = stripped
