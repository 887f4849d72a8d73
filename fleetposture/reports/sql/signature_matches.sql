-- uses: clean_software, signatures
WITH patterns AS (
    SELECT signature_list, '(^|[^\p{L}\p{N}_])(' || string_agg(signature, '|') || ')($|[^\p{L}\p{N}_])' AS pattern
    FROM signatures
    GROUP BY signature_list
)
SELECT
    product_name_0, row_count,
    count(*) FILTER (signature_list = 'antivirus') > 0 AS is_antivirus,
    count(*) FILTER (signature_list = 'password_manager') > 0 AS is_password_manager
FROM (SELECT product_name_0, count(*) AS row_count FROM clean_software GROUP BY 1)
LEFT JOIN patterns ON regexp_matches(lower(product_name_0), pattern)
GROUP BY product_name_0, row_count
