-- uses: clean_services
SELECT
    d.row_seq AS device_seq, d.resource_id,
    coalesce(lower(status) = 'running', false) AS enabled,
    CASE WHEN s.row_seq IS NULL THEN 'Service not found' ELSE coalesce(status, '') END AS explanation
FROM devices AS d
LEFT JOIN (
    SELECT DISTINCT ON (resource_id) *
    FROM clean_services
    WHERE contains(lower(name), 'mpssvc') OR contains(lower(name), 'windows firewall')
    ORDER BY row_seq
) AS s USING (resource_id)
