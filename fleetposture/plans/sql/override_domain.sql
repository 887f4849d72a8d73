-- uses: pairs_by_run
SELECT
    user_seq, device_seq, 'email:' || address AS real_id,
    replace(real_id, '@example.com', '@sandbox.example.com') AS sandbox_id
FROM pairs_by_run
WHERE run = 'full'
