-- uses: antivirus_reports, product_states
SELECT DISTINCT
    a.row_seq AS antivirus_seq, f.row_seq AS firewall_seq, resource_id,
    a.scanned_at AS antivirus_at, f.scanned_at AS firewall_at
FROM antivirus_reports AS a
JOIN (FROM firewall_product JOIN product_states USING (product_state0)) AS f USING (resource_id, decoded)
WHERE decoded = 'DISABLED' AND abs(epoch_us(a.scanned_at) - epoch_us(f.scanned_at)) <= 3600000000
