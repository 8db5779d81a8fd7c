-- uses: us_rows, stream_us_flags, fi_survivors, fi_group_stats
WITH tested AS (
    SELECT 'us' AS market, side, issuer, filing_day AS report_day, 'USD' AS currency, '' AS isin,
        party, price, amount
    FROM us_rows JOIN stream_us_flags USING (side, issuer, filing_day)
    UNION ALL
    SELECT 'fi', side, issuer, pub_day, currency, isin, party, price,
        CASE WHEN price > 0 AND volume > 0 THEN price * volume END
    FROM fi_survivors JOIN fi_group_stats USING (side, issuer, pub_day, currency, isin)
    WHERE run = 'usual' AND verdict LIKE 'pass%'
)
SELECT market, side, issuer, report_day, currency, isin, list(DISTINCT party ORDER BY party) AS parties,
    count(*) AS trades, min(price) AS min_price, max(price) AS max_price, coalesce(sum(amount), 0) AS amount
FROM tested
GROUP BY ALL
