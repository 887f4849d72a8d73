-- uses: records_by_run
SELECT * EXCLUDE (run, user_seq, device_seq, rejection_reason)
FROM records_by_run
WHERE run = 'full' AND rejection_reason IS NULL
