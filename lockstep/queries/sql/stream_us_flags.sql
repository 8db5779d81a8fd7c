-- uses: us_groups
SELECT side, issuer, day AS filing_day, parties, trades, span_abs, span_pct
FROM us_groups
WHERE basis = 'filing' AND verdict LIKE 'pass%'
