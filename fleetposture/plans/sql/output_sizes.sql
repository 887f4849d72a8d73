-- uses: device_sync
SELECT unnest(['merged', 'payload']) AS output, count(*) AS records FROM device_sync
UNION ALL
SELECT 'rejected', count(rejection_reason) FROM device_sync HAVING count(rejection_reason) > 0
