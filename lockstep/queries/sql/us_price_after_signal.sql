-- uses: us_rows, us_group_stats
WITH daily AS (SELECT issuer, trade_day, median(price) AS price FROM us_rows WHERE price > 0 GROUP BY ALL)
SELECT g.issuer, filing_day, verdict LIKE 'pass%' AS coordinated, median_price AS entry_price,
    trade_day AS later_day, price AS later_price, price / median_price AS price_ratio
FROM us_group_stats g
LEFT JOIN daily ON daily.issuer = g.issuer AND trade_day BETWEEN filing_day + 30 AND filing_day + 90
WHERE median_price > 0
QUALIFY row_number() OVER (PARTITION BY g.issuer, filing_day ORDER BY trade_day) = 1
