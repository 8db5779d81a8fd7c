-- uses: us_rows
SELECT issuer, filing_day, count(DISTINCT party) AS parties, count(*) AS trades,
    max(price) - min(price) AS span_abs, median(price) AS median_price
FROM us_rows
WHERE side = 'buy' AND issuer IS NOT NULL AND load_day < filing_day + 4
    AND filing_day + 4 <= (SELECT max(load_day) FROM us_rows)
GROUP BY issuer, filing_day
HAVING parties >= 2 AND count(price) >= 2
    AND span_abs <= greatest(0.02::DOUBLE, 0.003::DOUBLE * abs(median_price))
