-- uses: fi_groups
SELECT side, issuer, day AS pub_day, * EXCLUDE (run, side, issuer, day) FROM fi_groups WHERE run = 'usual'
