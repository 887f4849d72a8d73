-- uses: signature_hits, update_readings, drive_readings, lock_readings, antivirus_sightings, auto_update_signal
WITH moments(early, cutoff) AS (
    VALUES (true, TIMESTAMPTZ '2025-03-01 00:00:00+00'), (false, TIMESTAMPTZ 'infinity')
), readings AS (
    SELECT signature_list AS control, resource_id, row_seq, __loaded_at, true AS enabled
    FROM installed_software JOIN signature_hits ON name = product_name_0 AND whole_word
    UNION ALL
    SELECT 'antivirus', resource_id, row_seq, __loaded_at, true FROM antivirus_product
    UNION ALL
    SELECT 'auto_update', resource_id, row_seq, __loaded_at, setting = '4'
    FROM windows_update JOIN update_readings USING (row_seq, resource_id)
    UNION ALL
    SELECT 'encryption', resource_id, row_seq, __loaded_at, encrypted
    FROM bitlocker JOIN drive_readings USING (row_seq, resource_id)
    UNION ALL
    SELECT 'screen_lock', resource_id, row_seq, __loaded_at, locks
    FROM screensaver JOIN lock_readings USING (row_seq, resource_id)
), last_readings AS (
    SELECT early, control, resource_id, arg_max(enabled, row_seq) AS enabled
    FROM readings JOIN moments ON __loaded_at < cutoff
    GROUP BY ALL
), questions AS (
    SELECT
        row_seq AS device_seq, resource_id, early,
        unnest(['antivirus', 'auto_update', 'password_manager', 'encryption', 'screen_lock']) AS control,
        row_seq IN (SELECT device_seq FROM antivirus_sightings WHERE source = 'sensor') AS has_sensor,
        row_seq IN (SELECT device_seq FROM auto_update_signal WHERE explanation LIKE '%by policy') AS blocked
    FROM devices, moments
    WHERE __loaded_at < (SELECT min(cutoff) FROM moments)
), answers AS (
    SELECT device_seq, resource_id, control, early, CASE control
        WHEN 'antivirus' THEN has_sensor OR coalesce(enabled, false)
        WHEN 'auto_update' THEN NOT blocked AND coalesce(enabled, false)
        WHEN 'password_manager' THEN coalesce(enabled, false)
        ELSE enabled
    END AS flag
    FROM questions LEFT JOIN last_readings USING (early, control, resource_id)
)
SELECT
    device_seq, resource_id, control,
    max(flag) FILTER (early) AS was_enabled,
    max(flag) FILTER (NOT early) AS is_enabled,
    CASE WHEN was_enabled IS NULL THEN 'first_report' WHEN is_enabled THEN 'fixed' ELSE 'regressed' END AS change
FROM answers
GROUP BY device_seq, resource_id, control
HAVING was_enabled IS DISTINCT FROM is_enabled
