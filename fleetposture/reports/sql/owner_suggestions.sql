-- uses: user_accounts, device_accounts
-- The built-in edit distance counts bytes, so it only narrows the search; the slices count characters.
SELECT d.row_seq AS device_seq, u.user_seq, d.account AS device_user, u.account AS suggested_user
FROM (FROM device_accounts ANTI JOIN user_accounts USING (account, realm)) AS d
JOIN user_accounts AS u ON u.realm = d.realm AND abs(length(u.account) - length(d.account)) <= 1
WHERE levenshtein(d.account, u.account) <= 4 AND EXISTS (
    SELECT 1
    FROM range(1, greatest(length(d.account), length(u.account)) + 1) AS places(place)
    WHERE left(d.account, place - 1) = left(u.account, place - 1)
        AND substr(d.account, place + (length(d.account) >= length(u.account))::INTEGER)
            = substr(u.account, place + (length(u.account) >= length(d.account))::INTEGER)
)
