-- uses: antivirus_sightings
SELECT
    d.row_seq AS device_seq, d.resource_id,
    count(place) > 0 AS enabled,
    coalesce(list(name ORDER BY place) FILTER (name <> ''), []) AS apps
FROM devices AS d
LEFT JOIN (SELECT device_seq, name, min(place) AS place FROM antivirus_sightings GROUP BY ALL) AS s
    ON s.device_seq = d.row_seq
GROUP BY d.row_seq, d.resource_id
