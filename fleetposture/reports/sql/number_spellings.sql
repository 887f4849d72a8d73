-- uses: clean_drives, clean_screensavers, whitespace
SELECT *, try_cast(regexp_extract(trim(value, (FROM whitespace)), '^[+-]?[0-9]+$') AS BIGINT) AS number
FROM (
    SELECT 'bitlocker', 'encryptionpercentage', encryptionpercentage, count(*) FROM clean_drives GROUP BY 3
    UNION ALL
    SELECT 'screensaver', 'waitinterval', waitinterval, count(*) FROM clean_screensavers GROUP BY 3
) AS counted(table_name, column_name, value, row_count)
