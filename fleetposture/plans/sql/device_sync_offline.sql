-- uses: outlines_by_run, antivirus_sightings
SELECT * EXCLUDE (run) REPLACE (
    device_seq IN (SELECT device_seq FROM antivirus_sightings WHERE source <> 'registration') AS antivirus_enabled,
    NULL::BOOLEAN AS encryption_enabled,
    NULL::BOOLEAN AS screen_lock_enabled,
    NULL::BOOLEAN AS firewall_enabled
)
FROM outlines_by_run
WHERE run = 'offline'
