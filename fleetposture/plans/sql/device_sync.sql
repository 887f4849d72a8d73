-- uses: outlines_by_run
SELECT * EXCLUDE (run) FROM outlines_by_run WHERE run = 'full'
