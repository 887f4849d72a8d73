-- uses: clean_devices, clean_antivirus, security_software, whitespace
-- Every sign of antivirus on a device row, with its place in the device's list of names.
SELECT d.row_seq AS device_seq, 'software' AS source, name, [1, s.row_seq] AS place
FROM clean_devices AS d JOIN security_software AS s USING (resource_id)
WHERE signature_list = 'antivirus'
UNION ALL
SELECT row_seq, 'sensor', 'Microsoft Defender for Endpoint', [2]
FROM clean_devices
WHERE trim(sense_id, (FROM whitespace)) <> ''
UNION ALL
SELECT d.row_seq, 'registration', display_name0, [3, p.row_seq]
FROM clean_devices AS d JOIN clean_antivirus AS p USING (resource_id)
