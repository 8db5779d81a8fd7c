-- uses: us_rows, us_group_stats
SELECT g.issuer, g.filing_day AS end_day, count(DISTINCT r.filing_day) AS active_days,
    count(DISTINCT party) AS parties, count(*) AS trades, max(price) - min(price) AS span_abs,
    median(price) AS median_price, g.verdict LIKE 'pass%' AS passes_alone
FROM us_group_stats g
JOIN us_rows r ON r.issuer = g.issuer AND r.filing_day BETWEEN g.filing_day - 6 AND g.filing_day
WHERE side = 'buy'
GROUP BY g.issuer, g.filing_day, g.verdict
HAVING count(DISTINCT party) >= 2 AND count(price) >= 2
    AND max(price) - min(price) <= greatest(0.02::DOUBLE, 0.003::DOUBLE * abs(median(price)))
