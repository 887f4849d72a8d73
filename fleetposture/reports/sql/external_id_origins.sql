-- uses: clean_devices, device_identity
SELECT device_seq, external_id, CASE external_id
    WHEN i.serial_number THEN 'serial_number'
    WHEN aad_device_id THEN 'aad_device_id'
    WHEN i.resource_id::VARCHAR THEN 'resource_id'
END AS origin
FROM device_identity AS i JOIN clean_devices ON row_seq = device_seq
