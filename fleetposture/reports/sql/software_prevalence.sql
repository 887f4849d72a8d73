-- uses: installations
SELECT
    name AS product_name, device_count, version_count, version AS top_version, devices AS top_version_devices,
    device_count / (SELECT count(DISTINCT resource_id) FROM installations) AS fleet_share
FROM (
    SELECT name, count(DISTINCT resource_id) AS device_count, count(DISTINCT version) AS version_count
    FROM installations
    GROUP BY name
)
JOIN (SELECT name, version, count(DISTINCT resource_id) AS devices FROM installations GROUP BY ALL) USING (name)
QUALIFY row_number() OVER (PARTITION BY name ORDER BY devices DESC, version) = 1
