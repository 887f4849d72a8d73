-- uses: outlines_by_run, pairs_by_run
SELECT user_seq, device_seq, resource_id, personnel_id, external_id
FROM outlines_by_run JOIN pairs_by_run USING (run, user_seq, device_seq)
WHERE run = 'offline' AND rejection_reason = 'missing_personnelId'
