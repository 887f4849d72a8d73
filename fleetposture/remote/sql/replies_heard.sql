-- The replies that a lookup gets to hear: at most three, and none after the first that settles it.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY email ORDER BY row_seq) AS attempt,
        http_status IS NULL OR http_status = 429 OR http_status >= 500 AS retryable
    FROM personnel_replies
)
SELECT * FROM numbered
QUALIFY attempt <= least(3, min(attempt) FILTER (NOT retryable) OVER (PARTITION BY email))
