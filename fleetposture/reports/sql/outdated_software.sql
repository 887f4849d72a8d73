-- uses: installations, whitespace
WITH numbered AS (
    SELECT resource_id, name, list_resize(string_split(stripped, '.')::INTEGER[], 4, 0) AS number
    FROM (SELECT *, trim(version, (FROM whitespace)) AS stripped FROM installations)
    WHERE regexp_full_match(stripped, '[0-9]{1,9}(\.[0-9]{1,9}){0,3}')
), ranked AS (
    SELECT
        *,
        max(number) OVER (PARTITION BY name) AS newest,
        dense_rank() OVER (PARTITION BY name ORDER BY number DESC) - 1 AS behind
    FROM numbered
)
SELECT
    resource_id, name AS product_name,
    array_to_string(max(number), '.') AS installed_version,
    array_to_string(max(newest), '.') AS newest_version,
    min(behind) AS versions_behind
FROM ranked
GROUP BY resource_id, name
HAVING versions_behind > 0
