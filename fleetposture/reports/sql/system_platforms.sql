-- uses: clean_devices, device_identity
SELECT operating_system_name_and0, count(*) AS row_count, platform_name
FROM clean_devices JOIN device_identity ON device_seq = row_seq
GROUP BY ALL
