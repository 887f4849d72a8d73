-- uses: drive_readings
SELECT
    resource_id,
    last(encrypted ORDER BY row_seq) AS enabled,
    last(drive ORDER BY row_seq) AS judged_drive,
    any_value(encrypted) FILTER (drive = 'C:') AS system_drive_encrypted,
    count(*) FILTER (encrypted) AS encrypted_drives,
    count(*) FILTER (NOT encrypted) AS unencrypted_drives
FROM (SELECT DISTINCT ON (resource_id, drive) * FROM drive_readings ORDER BY row_seq DESC)
WHERE resource_id IS NOT NULL
GROUP BY resource_id
HAVING count(DISTINCT encrypted) = 2
