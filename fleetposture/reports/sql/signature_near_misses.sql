-- uses: signature_hits, installations
SELECT name AS product_name, signature, signature_list, device_count
FROM signature_hits
JOIN (SELECT name, count(DISTINCT resource_id) AS device_count FROM installations GROUP BY name) USING (name)
QUALIFY NOT bool_or(whole_word) OVER (PARTITION BY name, signature_list)
