-- uses: us_rows
SELECT row_id, issuer, trade_day, price,
    median(price) FILTER (price > 0) OVER issuer_month AS month_median, price / month_median AS ratio
FROM us_rows
WHERE issuer IS NOT NULL AND trade_day IS NOT NULL AND price <> 0
WINDOW issuer_month AS (PARTITION BY issuer, date_trunc('month', trade_day))
QUALIFY count(*) FILTER (price > 0) OVER issuer_month >= 5 AND (ratio >= 5 OR ratio <= 0.2::DOUBLE)
