-- uses: candidate_pairs
SELECT * FROM candidate_pairs
QUALIFY matched_by = 'machine_name' OR NOT bool_or(matched_by = 'machine_name') OVER (PARTITION BY run, user_seq)
