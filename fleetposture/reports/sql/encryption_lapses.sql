-- uses: drive_readings
-- A lapse and the encrypted report that ends it have the same number of encrypted reports before them.
SELECT
    resource_id, drive,
    min(scanned_at) AS began_at,
    max(scanned_at) FILTER (encrypted) AS fixed_at,
    count(*) FILTER (NOT encrypted) AS reports
FROM (
    SELECT *, count(*) FILTER (encrypted) OVER (
        PARTITION BY resource_id, drive ORDER BY scanned_at, row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS encrypted_before
    FROM (SELECT DISTINCT * FROM drive_readings WHERE resource_id IS NOT NULL AND scanned_at IS NOT NULL)
)
GROUP BY resource_id, drive, encrypted_before
HAVING reports > 0
