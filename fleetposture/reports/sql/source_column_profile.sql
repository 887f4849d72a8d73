-- uses: whitespace
WITH stored AS (
    SELECT 'directory_users' AS table_name, to_json(t) AS cells FROM directory_users AS t
    UNION ALL SELECT 'devices', to_json(t) FROM devices AS t
    UNION ALL SELECT 'installed_software', to_json(t) FROM installed_software AS t
    UNION ALL SELECT 'windows_update', to_json(t) FROM windows_update AS t
), text_cells AS (
    SELECT table_name, column_name, cells IS NOT NULL AS is_row, cells ->> column_name AS value
    FROM information_schema.columns LEFT JOIN stored USING (table_name)
    WHERE data_type = 'VARCHAR' AND table_name IN ('directory_users', 'devices', 'installed_software', 'windows_update')
)
SELECT
    table_name, column_name,
    count(*) FILTER (is_row) AS row_count,
    count(*) FILTER (is_row AND value IS NULL) AS null_rows,
    count(*) FILTER (value IN ('null', 'NULL', 'Null')) AS token_rows,
    count(*) FILTER (value = '') AS empty_rows,
    count(*) FILTER (value <> trim(value, (FROM whitespace))) AS padded_rows,
    count(DISTINCT value) AS distinct_values,
    max(length(value)) AS max_length
FROM text_cells
GROUP BY table_name, column_name
