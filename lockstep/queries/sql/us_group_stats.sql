-- uses: us_groups
SELECT issuer, day AS filing_day, * EXCLUDE (basis, side, issuer, day)
FROM us_groups
WHERE basis = 'filing' AND side = 'buy'
