-- uses: records_by_run
SELECT * EXCLUDE (run, rejection_reason) FROM records_by_run WHERE run = 'full'
