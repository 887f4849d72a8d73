-- uses: installations
SELECT
    resource_id, row_number() OVER (PARTITION BY resource_id ORDER BY min(row_seq)) AS position,
    name, version, name AS description
FROM installations
GROUP BY resource_id, name, version
