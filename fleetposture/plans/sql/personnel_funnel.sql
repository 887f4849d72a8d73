-- uses: addressed_users, personnel_status_lookup
SELECT user_count, active, user_count - active - lookup_errors AS "excluded", lookup_errors
FROM (
    SELECT
        count(*) AS user_count,
        count(*) FILTER (status IN ('CURRENT_EMPLOYEE', 'CURRENT_CONTRACTOR')) AS active,
        count(*) FILTER (lookup_error) AS lookup_errors
    FROM addressed_users LEFT JOIN personnel_status_lookup USING (email)
)
