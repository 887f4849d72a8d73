-- uses: installations, signature_hits
SELECT resource_id, signature_list, name, min(row_seq) AS row_seq
FROM installations JOIN signature_hits USING (name)
WHERE whole_word
GROUP BY ALL
