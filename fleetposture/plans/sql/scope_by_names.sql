-- uses: tested_devices, active_personnel
SELECT row_seq AS device_seq, resource_id, device_name, user_name0 AS user_name
FROM tested_devices
WHERE user_name0 <> '' AND user_name0 IN (SELECT user_name FROM active_personnel)
