-- uses: antivirus_sightings
SELECT
    device_seq, (row_number() OVER (PARTITION BY device_seq ORDER BY min(place)))::INTEGER AS position,
    name, first(source ORDER BY place) AS source
FROM antivirus_sightings
WHERE name <> ''
GROUP BY device_seq, name
