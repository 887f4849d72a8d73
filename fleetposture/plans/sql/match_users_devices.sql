-- uses: pairs_by_run
SELECT user_seq, device_seq, resource_id, matched_by FROM pairs_by_run WHERE run = 'full'
