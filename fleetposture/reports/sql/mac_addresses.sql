-- uses: latest_device_settings
SELECT resource_id, coalesce(nullif(macaddress0, ''), nullif(macaddress, '')) AS mac_address
FROM latest_device_settings
WHERE adapter_seq IS NOT NULL
