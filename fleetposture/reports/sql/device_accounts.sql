-- uses: tested_devices, whitespace
SELECT
    *,
    lower(trim(user_name0, (FROM whitespace))) AS account,
    lower(trim(coalesce(user_domain0, ''), (FROM whitespace))) AS realm
FROM tested_devices
WHERE trim(user_name0, (FROM whitespace)) <> ''
