-- uses: update_readings
WITH pauses AS (
    SELECT
        *,
        epoch_us(scanned_at) - lag(epoch_us(scanned_at)) OVER (PARTITION BY resource_id ORDER BY scanned_at) AS pause
    FROM update_readings
    WHERE resource_id IS NOT NULL AND scanned_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > 14 * 86400000000) OVER (PARTITION BY resource_id ORDER BY scanned_at) AS spell
    FROM pauses
)
SELECT resource_id, min(scanned_at) AS first_scan, max(scanned_at) AS last_scan, count(*) AS reports
FROM numbered
GROUP BY resource_id, spell
