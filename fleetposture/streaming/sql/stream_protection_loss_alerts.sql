-- uses: antivirus_reports
SELECT
    row_seq AS alert_seq, resource_id, display_name,
    lag(scanned_at) OVER timeline AS last_enabled_at, scanned_at AS disabled_at
FROM antivirus_reports
WHERE decoded <> 'UNKNOWN' AND resource_id IS NOT NULL AND scanned_at IS NOT NULL
WINDOW timeline AS (PARTITION BY resource_id, display_name ORDER BY scanned_at, row_seq)
QUALIFY decoded = 'DISABLED' AND lag(decoded) OVER timeline = 'ENABLED'
