-- uses: passing_records_by_run
SELECT * EXCLUDE (run, rejection_reason) FROM passing_records_by_run WHERE run = 'full'
