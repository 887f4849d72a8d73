-- uses: inventory_tables, inventory_rows
SELECT
    table_name,
    count(row_seq) AS row_count,
    count(row_seq) - count(DISTINCT row_seq) AS repeated_rows,
    count(row_seq) - count(resource_id) AS null_id_rows,
    count(resource_id) - count(known_id) AS orphan_rows,
    count(DISTINCT known_id) AS covered_devices,
    (SELECT count(DISTINCT resource_id) FROM devices) - count(DISTINCT known_id) AS missing_devices
FROM inventory_tables
LEFT JOIN inventory_rows USING (table_name)
LEFT JOIN (SELECT DISTINCT resource_id AS known_id FROM devices) ON known_id = resource_id
GROUP BY table_name
