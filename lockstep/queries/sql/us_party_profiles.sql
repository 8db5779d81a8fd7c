-- uses: us_rows, us_group_stats
SELECT party, count(*) AS trades, count(*) FILTER (side = 'buy') AS buys, count(*) FILTER (side = 'sell') AS sells,
    count(DISTINCT issuer) AS issuers,
    count(DISTINCT (issuer, filing_day)) FILTER (side = 'buy' AND verdict IS NOT NULL) AS buy_groups,
    count(DISTINCT (issuer, filing_day)) FILTER (side = 'buy' AND verdict LIKE 'pass%') AS passing_groups,
    coalesce(sum(amount) FILTER (side = 'buy'), 0) AS bought,
    coalesce(sum(amount) FILTER (side = 'sell'), 0) AS sold,
    min(filing_day) AS first_day, max(filing_day) AS last_day
FROM us_rows LEFT JOIN us_group_stats USING (issuer, filing_day)
WHERE is_named
GROUP BY party
