-- uses: clean_users, clean_devices, clean_adapters
SELECT value_name, column_name, count(*) AS row_count
FROM (
    SELECT 'email', CASE
        WHEN user_princiipal_name0 <> '' THEN 'user_princiipal_name0'
        WHEN user_principal_name0 <> '' THEN 'user_principal_name0'
    END FROM clean_users
    UNION ALL
    SELECT 'device_name', CASE WHEN netbios_name0 <> '' THEN 'netbios_name0' WHEN name0 <> '' THEN 'name0' END
    FROM clean_devices
    UNION ALL
    SELECT 'platform_version', CASE WHEN build01 <> '' THEN 'build01' WHEN buildext <> '' THEN 'buildext' END
    FROM clean_devices
    UNION ALL
    SELECT 'mac_address', CASE WHEN macaddress0 <> '' THEN 'macaddress0' WHEN macaddress <> '' THEN 'macaddress' END
    FROM clean_adapters
) AS choices(value_name, column_name)
GROUP BY ALL
