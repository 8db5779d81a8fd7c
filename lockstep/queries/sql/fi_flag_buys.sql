-- uses: fi_flagged_runs
SELECT * EXCLUDE (run) FROM fi_flagged_runs WHERE run = 'usual'
