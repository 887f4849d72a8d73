-- uses: tested_devices
SELECT row_seq AS device_seq, resource_id, device_name, nullif(user_name0, '') AS user_name
FROM tested_devices
WHERE prefixed
