-- uses: device_sync, installations, signatures, antivirus_sightings
WITH wider AS (
    FROM signatures
    UNION ALL
    VALUES ('antivirus', 'antivirus'), ('antivirus', 'malware'), ('password_manager', 'password')
), hits AS MATERIALIZED (
    SELECT DISTINCT name, signature_list
    FROM (SELECT DISTINCT name FROM installations)
    JOIN wider ON contains(lower(name), signature)
    WHERE regexp_matches(lower(name), '(^|[^\p{L}\p{N}_])' || signature || '($|[^\p{L}\p{N}_])')
), sightings AS MATERIALIZED (
    SELECT d.row_seq AS device_seq, signature_list, name, [1, i.row_seq] AS place
    FROM devices AS d JOIN installations AS i USING (resource_id) JOIN hits USING (name)
    UNION ALL
    SELECT device_seq, 'antivirus', name, place FROM antivirus_sightings
), found AS MATERIALIZED (
    SELECT
        device_seq,
        bool_or(signature_list = 'antivirus') AS has_antivirus,
        list(name ORDER BY place) FILTER (signature_list = 'antivirus' AND name <> '') AS antivirus,
        list(name ORDER BY place) FILTER (signature_list = 'password_manager') AS managers
    FROM (SELECT device_seq, signature_list, name, min(place) AS place FROM sightings GROUP BY ALL)
    GROUP BY device_seq
)
SELECT
    user_seq, device_seq, personnel_id, external_id,
    coalesce(has_antivirus, false) AS antivirus_enabled,
    auto_update_enabled,
    managers IS NOT NULL AS password_manager_enabled,
    encryption_enabled, screen_lock_enabled, firewall_enabled, app_count,
    coalesce(antivirus, []) AS antivirus_apps,
    coalesce(managers, []) AS password_manager_apps
FROM device_sync LEFT JOIN found USING (device_seq)
