-- uses: security_software
SELECT
    d.row_seq AS device_seq, d.resource_id,
    count(name) > 0 AS enabled,
    coalesce(list(name ORDER BY s.row_seq) FILTER (name IS NOT NULL), []) AS apps
FROM devices AS d
LEFT JOIN security_software AS s ON s.resource_id = d.resource_id AND signature_list = 'password_manager'
GROUP BY d.row_seq, d.resource_id
