-- uses: clean_software
SELECT
    row_seq, resource_id, product_name_0 AS name,
    coalesce(nullif(product_version_0, ''), 'Unknown') AS version, scanned_at
FROM clean_software
WHERE resource_id IS NOT NULL AND product_name_0 <> ''
