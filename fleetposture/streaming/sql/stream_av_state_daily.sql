-- uses: antivirus_reports
SELECT make_timestamp(epoch_us(scanned_at))::DATE AS scan_day, display_name, decoded, count(*) AS reports
FROM antivirus_reports
WHERE scanned_at IS NOT NULL
GROUP BY ALL
