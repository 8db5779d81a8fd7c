-- uses: us_flag_buys, us_flag_by_trade_date
SELECT f.issuer,
    count(*) FILTER (f.coordinated AND t.coordinated) AS both_bases,
    count(*) FILTER (f.coordinated AND NOT t.coordinated) AS filing_only,
    count(*) FILTER (NOT f.coordinated AND t.coordinated) AS trade_only,
    count(*) FILTER (NOT f.coordinated AND NOT t.coordinated) AS neither
FROM us_flag_buys f JOIN us_flag_by_trade_date t USING (row_id)
WHERE f.issuer IS NOT NULL
GROUP BY ALL
