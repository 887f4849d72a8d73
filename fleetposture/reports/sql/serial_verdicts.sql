-- uses: clean_devices, device_identity
SELECT d.serial_number, count(*) AS row_count, i.serial_number IS NOT NULL AS is_real
FROM clean_devices AS d JOIN device_identity AS i ON device_seq = row_seq
GROUP BY ALL
