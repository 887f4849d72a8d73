-- uses: addressed_users, replies_heard
SELECT
    email,
    max(employment_status) FILTER (http_status < 400) AS status,
    count(*) FILTER (retryable) = 3
        OR count(*) FILTER (http_status BETWEEN 400 AND 499 AND http_status NOT IN (404, 429)) > 0 AS lookup_error,
    least(3, 1 + count(*) FILTER (retryable))::INTEGER AS attempts,
    coalesce(sum(
        coalesce(CASE WHEN http_status = 429 THEN retry_after END, CASE attempt WHEN 1 THEN 5 ELSE 15 END)
    ) FILTER (retryable AND attempt < 3), 0)::BIGINT AS wait_seconds
FROM (SELECT DISTINCT email FROM addressed_users WHERE email IS NOT NULL)
LEFT JOIN replies_heard USING (email)
GROUP BY email
