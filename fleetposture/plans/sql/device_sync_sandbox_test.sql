-- uses: passing_records_by_run
SELECT * EXCLUDE (run) REPLACE (replace(personnelId, '@example.com', '@sandbox.example.com') AS personnelId)
FROM passing_records_by_run
WHERE run = 'sandbox'
