-- uses: tested_devices, active_personnel, match_users_devices, whitespace
WITH names AS (
    SELECT user_name, lower(trim(user_name, (FROM whitespace))) AS folded FROM active_personnel WHERE user_name <> ''
), left_out AS (
    SELECT
        *,
        coalesce(user_name0 IN (SELECT user_name FROM names), false) AS has_owner,
        lower(trim(coalesce(user_name0, ''), (FROM whitespace))) AS folded_user
    FROM tested_devices
    WHERE row_seq NOT IN (SELECT device_seq FROM match_users_devices)
)
SELECT row_seq AS device_seq, resource_id, CASE
    WHEN NOT has_owner AND folded_user = '' THEN 'no_user'
    WHEN NOT has_owner AND folded_user IN (SELECT folded FROM names) THEN 'user_spelling'
    WHEN NOT has_owner THEN 'no_active_user'
    WHEN fault IS NOT NULL THEN fault
    WHEN NOT prefixed THEN 'name_prefix'
    ELSE 'unmatched'
END AS reason
FROM left_out
