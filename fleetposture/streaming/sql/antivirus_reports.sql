-- uses: clean_antivirus, product_states
SELECT DISTINCT
    row_seq, resource_id, scanned_at,
    coalesce(nullif(display_name0, ''), '(no name)') AS display_name,
    coalesce(decoded, 'UNKNOWN') AS decoded
FROM clean_antivirus LEFT JOIN product_states USING (product_state0)
