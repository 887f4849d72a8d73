-- uses: device_sync, clean_devices
WITH colliding AS (
    SELECT user_seq, device_seq, external_id, aad_device_id, resource_id::VARCHAR AS own_id
    FROM device_sync JOIN clean_devices ON row_seq = device_seq
    WHERE rejection_reason = 'duplicate_externalId'
), free AS (
    SELECT id
    FROM (
        SELECT user_seq, device_seq, unnest([external_id, aad_device_id, own_id]) AS id FROM colliding
        UNION
        SELECT user_seq, device_seq, external_id FROM device_sync WHERE rejection_reason IS NULL
    )
    WHERE id NOT IN ('', 'None')
    GROUP BY id
    HAVING count(*) = 1
)
SELECT
    user_seq, device_seq, external_id,
    CASE WHEN aad_device_id IN (FROM free) THEN aad_device_id WHEN own_id IN (FROM free) THEN own_id END AS proposed_id
FROM colliding
