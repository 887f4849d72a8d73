-- uses: clean_software, scoped_devices
SELECT * FROM clean_software WHERE resource_id IN (SELECT resource_id FROM scoped_devices)
