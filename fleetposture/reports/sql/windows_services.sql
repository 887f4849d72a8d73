-- uses: clean_services
SELECT row_seq AS device_seq, resource_id, coalesce(entries, []) AS services, coalesce(len(entries), 0) AS service_count
FROM devices
LEFT JOIN (
    SELECT resource_id, list({
        'description': coalesce(description, ''),
        'name': coalesce(name, ''),
        'startType': coalesce(starttype, ''),
        'status': coalesce(status, '')
    } ORDER BY row_seq) AS entries
    FROM clean_services
    GROUP BY resource_id
) USING (resource_id)
