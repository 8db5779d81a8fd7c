-- uses: us_rows, us_group_stats
SELECT us_rows.*
FROM us_rows JOIN us_group_stats USING (issuer, filing_day)
WHERE side = 'buy' AND verdict LIKE 'pass%'
