-- uses: clean_devices, clean_adapters, placeholder_serials, whitespace
WITH RECURSIVE written AS (
    SELECT resource_id, 'serial' AS kind, serial_number AS value FROM clean_devices
    UNION ALL SELECT resource_id, 'directory', aad_device_id FROM clean_devices
    UNION ALL SELECT resource_id, 'mac', replace(coalesce(nullif(macaddress0, ''), macaddress), '-', ':')
    FROM clean_adapters
), identifiers AS (
    SELECT *
    FROM (SELECT DISTINCT resource_id, kind, lower(trim(value, (FROM whitespace))) AS value FROM written)
    WHERE resource_id IN (SELECT resource_id FROM devices) AND value <> ''
        AND NOT (kind = 'serial' AND value IN (FROM placeholder_serials))
        AND NOT (kind = 'directory' AND value = 'none')
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20
), links AS MATERIALIZED (
    SELECT DISTINCT a.resource_id AS here, b.resource_id AS there
    FROM identifiers AS a JOIN identifiers AS b USING (kind, value)
), reachable(resource_id, here) AS (
    SELECT resource_id, resource_id FROM devices WHERE resource_id IS NOT NULL
    UNION
    SELECT resource_id, there FROM reachable JOIN links USING (here)
)
SELECT resource_id, min(here) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY resource_id
