SELECT unnest([266240, 397568, 397584]) AS product_state0, 'ENABLED' AS decoded
UNION ALL
SELECT unnest([262144, 262160, 393216, 393472]), 'DISABLED'
