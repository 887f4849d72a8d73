-- uses: clean_devices, clean_adapters, placeholder_serials, whitespace
SELECT
    d.row_seq AS device_seq, d.resource_id,
    real_serial AS serial_number,
    coalesce(real_serial, nullif(aad_device_id, ''), d.resource_id::VARCHAR) AS external_id,
    coalesce(nullif(netbios_name0, ''), name0) AS alias,
    cputype0 AS model,
    CASE
        WHEN os LIKE '%windows%' THEN 'WINDOWS'
        WHEN os LIKE '%mac%' OR os LIKE '%darwin%' THEN 'MACOS'
        WHEN os LIKE '%linux%' THEN 'LINUX'
        WHEN os LIKE '%android%' THEN 'ANDROID'
        ELSE 'WINDOWS'
    END AS platform_name,
    coalesce(nullif(build01, ''), nullif(buildext, ''), 'Unknown') AS platform_version,
    coalesce(nullif(macaddress0, ''), nullif(macaddress, '')) AS mac_address
FROM (
    SELECT
        *,
        lower(operating_system_name_and0) AS os,
        CASE WHEN lower(trim(serial_number, (FROM whitespace))) NOT IN (FROM placeholder_serials)
            THEN serial_number
        END AS real_serial
    FROM clean_devices
) AS d
LEFT JOIN (SELECT DISTINCT ON (resource_id) * FROM clean_adapters ORDER BY row_seq DESC) USING (resource_id)
