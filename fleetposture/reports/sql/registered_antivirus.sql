-- uses: clean_antivirus
SELECT resource_id, coalesce(list(display_name0 ORDER BY first_seq) FILTER (display_name0 <> ''), []) AS names
FROM (SELECT resource_id, display_name0, min(row_seq) AS first_seq FROM clean_antivirus GROUP BY ALL)
WHERE resource_id IS NOT NULL
GROUP BY resource_id
