-- uses: us_rows, us_group_stats
WITH buys AS (
    SELECT issuer, filing_day, party, price, priced_trades
    FROM us_rows JOIN us_group_stats USING (issuer, filing_day)
    WHERE side = 'buy' AND verdict = 'wide_span' AND price IS NOT NULL
), starts AS (
    SELECT DISTINCT issuer, filing_day, price AS low_price FROM buys
), bands AS (
    SELECT issuer, filing_day, low_price, max(price) AS high_price, count(DISTINCT party) AS parties,
        count(*) AS trades, max(priced_trades) - count(*) AS trades_outside
    FROM starts JOIN buys USING (issuer, filing_day)
    WHERE price >= low_price AND price - low_price <= greatest(0.02::DOUBLE, 0.003::DOUBLE * abs(low_price))
    GROUP BY ALL
)
SELECT * FROM bands
WHERE parties >= 2
QUALIFY row_number() OVER (PARTITION BY issuer, filing_day ORDER BY parties DESC, low_price) = 1
