-- uses: installations
SELECT
    resource_id, count(*) AS product_count, count(*) FILTER (reach <= 3) AS rare_count,
    avg(ln((SELECT count(DISTINCT resource_id) FROM installations) / reach)) AS score,
    first(name ORDER BY reach, name) AS rarest_product
FROM (SELECT *, count(*) OVER (PARTITION BY name) AS reach FROM (SELECT DISTINCT resource_id, name FROM installations))
GROUP BY resource_id
