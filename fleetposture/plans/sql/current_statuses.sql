-- uses: replies_heard
SELECT email, employment_status AS status
FROM replies_heard
WHERE http_status < 400 AND employment_status IN ('CURRENT_EMPLOYEE', 'CURRENT_CONTRACTOR')
