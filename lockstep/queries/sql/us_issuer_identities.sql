-- uses: us_rows
WITH RECURSIVE texts AS (
    SELECT issuer, upper(regexp_replace(issuer, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS folded, count(*) AS row_count
    FROM us_rows
    WHERE folded <> ''
    GROUP BY ALL
), symbols AS (
    SELECT DISTINCT issuer, symbol FROM us_rows JOIN texts USING (issuer)
    WHERE symbol NOT IN ('', 'NONE', 'N/A', 'NA')
), links AS (
    SELECT a.issuer, b.issuer AS other FROM texts a JOIN texts b USING (folded)
    UNION
    SELECT a.issuer, b.issuer FROM symbols a JOIN symbols b USING (symbol)
), reach AS (
    SELECT issuer, issuer AS other FROM texts
    UNION
    SELECT reach.issuer, links.other FROM reach JOIN links ON links.issuer = reach.other
), names AS (
    SELECT reach.issuer, first(other ORDER BY row_count DESC, other) AS main_name, count(*) AS spellings
    FROM reach JOIN texts ON texts.issuer = other
    GROUP BY ALL
), listed AS (
    SELECT reach.issuer, list(DISTINCT symbol ORDER BY symbol) AS tickers
    FROM reach JOIN symbols ON symbols.issuer = other
    GROUP BY ALL
)
SELECT issuer, main_name, row_count, spellings, coalesce(tickers, []) AS tickers
FROM texts JOIN names USING (issuer) LEFT JOIN listed USING (issuer)
