-- uses: clean_antivirus, scoped_devices
SELECT *, count(*) OVER () AS total_groups, (sum(row_count) OVER ())::BIGINT AS total_rows
FROM (
    SELECT
        coalesce(nullif(display_name0, ''), '(no name)') AS display_name, product_state0 AS product_state,
        count(*) AS row_count, min(row_seq) AS first_seq
    FROM clean_antivirus
    WHERE resource_id IN (SELECT resource_id FROM scoped_devices)
    GROUP BY ALL
)
