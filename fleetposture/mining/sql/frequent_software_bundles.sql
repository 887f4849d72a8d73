-- uses: installations
WITH RECURSIVE fleet AS (
    SELECT count(DISTINCT resource_id) AS size, greatest(5, (size + 19) // 20) AS needed FROM installations
), common AS MATERIALIZED (
    SELECT name, list(DISTINCT resource_id) AS holders
    FROM installations
    GROUP BY name
    HAVING len(holders) >= (SELECT needed FROM fleet)
), bundles(products, holders) AS (
    SELECT [name], holders FROM common
    UNION ALL
    SELECT * FROM (
        SELECT list_append(products, name), list_intersect(bundles.holders, common.holders) AS holders
        FROM bundles JOIN common ON name > products[-1]
    )
    WHERE len(holders) >= (SELECT needed FROM fleet)
)
SELECT
    products, len(products)::INTEGER AS product_count, len(holders) AS device_count,
    len(holders) / (SELECT size FROM fleet) AS support
FROM bundles
WHERE len(products) > 1
