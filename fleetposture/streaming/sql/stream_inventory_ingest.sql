-- uses: clean_software
SELECT DISTINCT * FROM clean_software WHERE resource_id IS NOT NULL
