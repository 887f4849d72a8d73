-- uses: clean_devices
-- Every device row with its name, the first eligibility test it fails, and whether the name has a known prefix.
SELECT
    *,
    coalesce(nullif(netbios_name0, ''), nullif(name0, '')) AS device_name,
    CASE
        WHEN NOT is_assigned_to_user0 THEN 'unassigned'
        WHEN is_virtual_machine0 THEN 'virtual'
        WHEN decommissioned0 <> 0 THEN 'decommissioned'
        WHEN obsolete0 <> 0 THEN 'obsolete'
        WHEN active0 = 0 THEN 'inactive'
        WHEN contains(operating_system_name_and0, 'Server') THEN 'server'
    END AS fault,
    coalesce(upper(device_name)[:2] IN ('NW', 'GI'), false) AS prefixed
FROM clean_devices
