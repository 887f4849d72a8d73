-- uses: update_readings
WITH marked AS (
    SELECT
        *,
        setting IS DISTINCT FROM lag(setting) OVER (PARTITION BY resource_id ORDER BY scanned_at, row_seq) AS changed
    FROM update_readings
    WHERE resource_id IS NOT NULL AND scanned_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY resource_id ORDER BY scanned_at, row_seq) AS version
    FROM marked
)
SELECT
    resource_id, version, setting, min(scanned_at) AS valid_from,
    lead(min(scanned_at)) OVER (PARTITION BY resource_id ORDER BY version) AS valid_to,
    count(*) AS reports
FROM numbered
GROUP BY resource_id, version, setting
