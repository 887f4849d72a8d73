-- uses: whitespace
SELECT
    row_seq, resource_id,
    coalesce(
        lower(trim(isenabled, (FROM whitespace))) IN ('true', '1', 't', 'yes')
            AND lower(trim(issecure, (FROM whitespace))) IN ('true', '1', 't', 'yes'),
        false
    ) AS locks,
    try_cast(regexp_extract(trim(waitinterval, (FROM whitespace)), '^[+-]?[0-9]+$') AS BIGINT) AS lock_time
FROM screensaver
