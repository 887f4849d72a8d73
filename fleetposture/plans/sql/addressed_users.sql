-- uses: clean_users
-- Every account with its address as written and as it is looked up.
SELECT * EXCLUDE (candidate), CASE WHEN contains(candidate, '@') THEN candidate END AS address, lower(address) AS email
FROM (SELECT *, coalesce(nullif(user_princiipal_name0, ''), user_principal_name0) AS candidate FROM clean_users)
