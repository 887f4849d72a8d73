-- uses: inventory_rows
WITH settings AS (
    FROM inventory_rows WHERE table_name IN ('windows_update', 'bitlocker', 'screensaver', 'network_adapter')
), chosen AS (
    SELECT DISTINCT ON (table_name, resource_id)
        table_name, resource_id, row_seq AS chosen_seq, scanned_at AS chosen_scan
    FROM settings
    ORDER BY row_seq DESC
), newest AS (
    SELECT DISTINCT ON (table_name, resource_id)
        table_name, resource_id, row_seq AS newest_seq, scanned_at AS newest_scan
    FROM settings
    WHERE scanned_at IS NOT NULL
    ORDER BY scanned_at DESC, row_seq DESC
)
SELECT * FROM chosen JOIN newest USING (table_name, resource_id) WHERE chosen_scan IS NULL OR chosen_scan < newest_scan
