-- uses: installations
WITH aged AS (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY resource_id ORDER BY scanned_at DESC) AS age,
        max(scanned_at) OVER (PARTITION BY resource_id) AS changed_at
    FROM installations
    WHERE scanned_at IS NOT NULL
    QUALIFY min(scanned_at) OVER (PARTITION BY resource_id) < changed_at
), compared AS (
    SELECT
        resource_id, name, changed_at,
        list_sort(coalesce(list(DISTINCT version) FILTER (age = 2), [])) AS old_versions,
        list_sort(coalesce(list(DISTINCT version) FILTER (age = 1), [])) AS new_versions
    FROM aged
    GROUP BY resource_id, name, changed_at
)
SELECT
    resource_id, name AS product_name,
    CASE WHEN old_versions = [] THEN 'added' WHEN new_versions = [] THEN 'removed' ELSE 'version_changed' END AS change,
    old_versions, new_versions, changed_at
FROM compared
WHERE old_versions <> new_versions
