-- uses: drive_readings
WITH reports AS (
    SELECT *, make_timestamp(epoch_us(scanned_at))::DATE AS report_day
    FROM drive_readings
    WHERE resource_id IS NOT NULL AND scanned_at IS NOT NULL
), states AS (
    SELECT DISTINCT ON (scan_day, resource_id) scan_day, encrypted
    FROM (SELECT DISTINCT report_day AS scan_day FROM reports) JOIN reports ON report_day <= scan_day
    ORDER BY scanned_at DESC, row_seq DESC
)
SELECT
    scan_day, count(*) AS known_devices, count(*) FILTER (encrypted) AS encrypted_devices,
    encrypted_devices / known_devices AS encrypted_share
FROM states
GROUP BY scan_day
