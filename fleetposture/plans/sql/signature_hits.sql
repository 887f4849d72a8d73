-- uses: installations, signatures
-- Every signature that occurs in a product name, and whether it stands there as a whole word.
SELECT
    name, signature, signature_list,
    regexp_matches(lower(name), '(^|[^\p{L}\p{N}_])' || signature || '($|[^\p{L}\p{N}_])') AS whole_word
FROM (SELECT DISTINCT name FROM installations)
JOIN signatures ON contains(lower(name), signature)
