-- uses: clean_drives, whitespace
SELECT
    row_seq, resource_id, scanned_at,
    coalesce(nullif(driveletter, ''), 'C:') AS drive,
    try_cast(regexp_extract(trim(encryptionpercentage, (FROM whitespace)), '^[+-]?[0-9]+$') AS BIGINT) AS percentage,
    coalesce(trim(protectionstatus, (FROM whitespace)) = '1', false)
        AND coalesce(regexp_full_match(trim(encryptionpercentage, (FROM whitespace)), '\+?0*100'), false) AS encrypted
FROM clean_drives
