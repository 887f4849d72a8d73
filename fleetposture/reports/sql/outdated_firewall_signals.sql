-- uses: clean_services
SELECT
    resource_id,
    first(coalesce(status, '') ORDER BY row_seq) AS first_status,
    last(coalesce(status, '') ORDER BY row_seq) AS last_status,
    lower(last_status) = 'running' AS running_now
FROM clean_services
WHERE resource_id IS NOT NULL AND (contains(lower(name), 'mpssvc') OR contains(lower(name), 'windows firewall'))
GROUP BY resource_id
HAVING running_now <> (lower(first_status) = 'running')
