-- uses: records_by_run
SELECT * EXCLUDE (run) FROM records_by_run WHERE run = 'full' AND rejection_reason IS NOT NULL
