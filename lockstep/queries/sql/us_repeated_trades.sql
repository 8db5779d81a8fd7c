-- uses: us_rows
SELECT min(row_id) AS first_row_id, party, issuer, trade_day, count(*) AS copies,
    count(DISTINCT accession_url) AS filings, count(DISTINCT loaded_at) AS loads,
    CASE WHEN filings > 1 THEN 'several_filings' WHEN loads > 1 THEN 'reloaded' ELSE 'within_load' END AS cause
FROM us_rows
WHERE is_named AND issuer IS NOT NULL AND trade_day IS NOT NULL
GROUP BY party, issuer, trade_day, code, price, shares
HAVING copies >= 2
