-- uses: product_states
SELECT table_name, 'product_state0' AS column_name, product_state0 AS value, row_count, decoded = 'ENABLED' AS enabled
FROM (
    SELECT 'antivirus_product' AS table_name, product_state0, count(*) AS row_count FROM antivirus_product GROUP BY 2
    UNION ALL
    SELECT 'firewall_product', product_state0, count(*) FROM firewall_product GROUP BY 2
)
LEFT JOIN product_states USING (product_state0)
