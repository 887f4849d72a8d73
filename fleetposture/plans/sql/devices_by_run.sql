-- uses: users_by_run, tested_devices
-- The eligible devices of each run's users, whatever their name.
SELECT owners.run, d.*
FROM tested_devices AS d
JOIN (SELECT DISTINCT run, user_name0 FROM users_by_run WHERE user_name0 <> '') AS owners USING (user_name0)
WHERE d.fault IS NULL
