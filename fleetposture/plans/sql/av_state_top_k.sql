-- uses: av_state_histogram, product_states
SELECT
    (row_number() OVER (ORDER BY row_count DESC, first_seq))::INTEGER AS position,
    display_name, product_state, row_count,
    coalesce(decoded, 'UNKNOWN') AS decoded,
    greatest(total_groups - 30, 0) AS groups_left_out
FROM av_state_histogram LEFT JOIN product_states ON product_state0 = product_state
QUALIFY position <= 30
