-- uses: installations
SELECT
    name AS product_name, version, min(scanned_at) AS first_seen, max(scanned_at) AS last_seen,
    first(resource_id ORDER BY scanned_at, row_seq) AS first_resource_id
FROM installations
WHERE scanned_at IS NOT NULL
GROUP BY name, version
