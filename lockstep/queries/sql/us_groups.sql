-- uses: us_rows
-- Every US group of both sides, by filing day and by trade day.
WITH dated AS (
    SELECT 'filing' AS basis, filing_day AS day, * FROM us_rows
    UNION ALL
    SELECT 'trade', trade_day, * FROM us_rows
), stats AS (
    SELECT basis, side, issuer, day,
        count(*) AS trades, count(DISTINCT party) AS parties, count(price) AS priced_trades,
        min(price) AS min_price, max(price) AS max_price, median(price) AS median_price,
        max(price) - min(price) AS span_abs
    FROM dated
    WHERE side IS NOT NULL AND issuer IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    CASE WHEN median_price = 0 THEN span_abs ELSE span_abs / abs(median_price) END AS span_pct,
    CASE
        WHEN parties < 2 THEN 'few_parties'
        WHEN priced_trades < 2 THEN 'few_prices'
        WHEN span_abs <= 0.02::DOUBLE THEN 'pass_abs'
        WHEN span_abs <= 0.003::DOUBLE * abs(median_price) THEN 'pass_pct'
        ELSE 'wide_span'
    END AS verdict
FROM stats
