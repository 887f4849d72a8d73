-- uses: installations, security_software
SELECT
    resource_id,
    coalesce(list(name ORDER BY row_seq) FILTER (signature_list = 'antivirus'), []) AS antivirus_software,
    coalesce(list(name ORDER BY row_seq) FILTER (signature_list = 'password_manager'), []) AS password_managers
FROM (SELECT DISTINCT resource_id FROM installations) LEFT JOIN security_software USING (resource_id)
GROUP BY resource_id
