-- uses: user_accounts, device_accounts, personnel_status_lookup, active_personnel
SELECT DISTINCT ON (row_seq) row_seq AS device_seq, resource_id, device_name, email, status
FROM device_accounts
JOIN user_accounts USING (account, realm)
JOIN personnel_status_lookup USING (email)
ANTI JOIN (SELECT account, realm FROM user_accounts JOIN active_personnel USING (user_seq)) USING (account, realm)
WHERE starts_with(status, 'FORMER')
    AND coalesce(decommissioned0, 0) = 0 AND coalesce(obsolete0, 0) = 0 AND coalesce(active0, 1) <> 0
ORDER BY user_seq
