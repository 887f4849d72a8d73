-- uses: clean_updates, clean_drives, clean_screensavers, clean_adapters
SELECT
    resource_id,
    u.row_seq AS update_seq, auoptions0,
    b.row_seq AS bitlocker_seq, protectionstatus, encryptionpercentage, driveletter,
    s.row_seq AS screensaver_seq, isenabled, issecure, waitinterval,
    a.row_seq AS adapter_seq, macaddress0, macaddress
FROM (SELECT DISTINCT ON (resource_id) * FROM clean_updates ORDER BY row_seq DESC) AS u
FULL JOIN (SELECT DISTINCT ON (resource_id) * FROM clean_drives ORDER BY row_seq DESC) AS b USING (resource_id)
FULL JOIN (SELECT DISTINCT ON (resource_id) * FROM clean_screensavers ORDER BY row_seq DESC) AS s USING (resource_id)
FULL JOIN (SELECT DISTINCT ON (resource_id) * FROM clean_adapters ORDER BY row_seq DESC) AS a USING (resource_id)
WHERE resource_id IS NOT NULL
