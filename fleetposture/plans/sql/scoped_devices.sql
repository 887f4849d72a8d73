-- uses: devices_by_run
SELECT row_seq AS device_seq, resource_id, device_name, user_name0 AS user_name
FROM devices_by_run
WHERE run = 'full' AND prefixed
