-- uses: installations
SELECT
    resource_id, min(resource_id) OVER clones AS group_id, count(*) OVER clones AS group_size, len(inventory) AS entries
FROM (
    SELECT resource_id, list_sort(list(DISTINCT [name, version])) AS inventory FROM installations GROUP BY resource_id
)
WHERE len(inventory) >= 10
WINDOW clones AS (PARTITION BY inventory)
QUALIFY group_size > 1
