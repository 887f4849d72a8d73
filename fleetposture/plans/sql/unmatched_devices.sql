-- uses: devices_by_run, match_users_devices
SELECT row_seq AS device_seq, resource_id, device_name, user_name0 AS user_name, user_domain0 AS user_domain
FROM (
    SELECT *, row_seq IN (SELECT device_seq FROM match_users_devices) AS paired
    FROM devices_by_run
    WHERE run = 'full' AND prefixed
)
QUALIFY NOT bool_or(paired) OVER (PARTITION BY resource_id, CASE WHEN resource_id IS NULL THEN device_name END)
