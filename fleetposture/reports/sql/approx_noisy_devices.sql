-- uses: inventory_rows
SELECT
    table_name, resource_id, count(*) AS row_estimate,
    (sum(count(*)) OVER (PARTITION BY table_name))::BIGINT AS table_rows
FROM inventory_rows
WHERE resource_id IS NOT NULL
GROUP BY table_name, resource_id
QUALIFY row_estimate * 500 >= table_rows
