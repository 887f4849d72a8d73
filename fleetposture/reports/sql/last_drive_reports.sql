-- uses: clean_drives
SELECT DISTINCT ON (resource_id) * FROM clean_drives WHERE resource_id IS NOT NULL ORDER BY row_seq DESC
