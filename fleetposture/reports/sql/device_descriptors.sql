-- uses: device_identity
SELECT device_seq, alias, model, platform_version FROM device_identity
