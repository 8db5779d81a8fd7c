-- uses: fi_survivors
WITH stats AS (
    SELECT run, side, issuer, day, currency, isin,
        count(*) AS trades, count(DISTINCT party) AS parties, count(price) AS priced_trades,
        min(price) AS min_price, max(price) AS max_price, median(price) AS median_price,
        max(price) - min(price) AS span_abs
    FROM fi_survivors
    WHERE issuer IS NOT NULL AND day IS NOT NULL AND currency IS NOT NULL AND isin IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    span_abs / greatest(median_price, 1e-9) AS span_pct,
    CASE
        WHEN parties < 2 THEN 'few_parties'
        WHEN priced_trades < 2 THEN 'few_prices'
        WHEN span_abs <= 0.02::DOUBLE THEN 'pass_abs'
        WHEN span_abs <= 0.003::DOUBLE * greatest(median_price, 1e-9) THEN 'pass_pct'
        ELSE 'wide_span'
    END AS verdict
FROM stats
