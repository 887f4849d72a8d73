-- uses: installations, signature_hits
WITH sightings AS (
    SELECT resource_id, signature_list AS control, name AS product_name, max(scanned_at) AS last_seen, latest_scan
    FROM installations
    JOIN signature_hits USING (name)
    JOIN (SELECT resource_id, max(scanned_at) AS latest_scan FROM installations GROUP BY ALL) USING (resource_id)
    WHERE whole_word
    GROUP BY ALL
)
SELECT *, EXISTS (
    FROM sightings AS kept
    WHERE kept.resource_id = gone.resource_id AND kept.control = gone.control AND kept.last_seen = kept.latest_scan
) AS replaced
FROM sightings AS gone
WHERE last_seen < latest_scan
