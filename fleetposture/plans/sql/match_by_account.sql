-- uses: candidate_pairs
SELECT user_seq, device_seq, resource_id FROM candidate_pairs WHERE run = 'full' AND matched_by = 'account'
