-- uses: us_rows, fi_rows
WITH cells AS (
    SELECT 'us' AS market, load_day,
        unnest(['buyer', 'issuer', 'transaction_code', 'trade_date', 'filing_date', 'price', 'shares']) AS field,
        unnest([buyer, t.issuer, transaction_code, trade_date, filing_date, t.price, t.shares]) AS written,
        unnest([false, false, false, trade_day IS NULL, filing_day IS NULL, r.price IS NULL, r.shares IS NULL])
            AS unread
    FROM us_trades t JOIN us_rows r USING (row_id)
    UNION ALL
    SELECT 'fi', load_day,
        unnest(['pub_date', 'tx_date', 'price', 'volume', 'buyer', 'issuer', 'nature', 'currency', 'isin']),
        unnest([pub_date, t.tx_date, t.price, t.volume, buyer, t.issuer, nature, t.currency, t.isin]),
        unnest([pub_day IS NULL, tx_day IS NULL, r.price IS NULL, r.volume IS NULL])
    FROM fi_trades t JOIN fi_rows r USING (row_id)
), marked AS (
    SELECT *, regexp_full_match(coalesce(written, ''), '[\s\pZ]*') AS blank FROM cells
)
SELECT market, date_trunc('month', load_day)::DATE AS load_month, field, count(*) AS row_count,
    count(*) FILTER (blank) AS missing, count(*) FILTER (unread AND NOT blank) AS unreadable
FROM marked
GROUP BY ALL
