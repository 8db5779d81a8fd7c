-- uses: us_flag_buys, fi_flag_buys
SELECT 'us' AS market, (SELECT count(*) FROM us_trades) AS rows_in, count(*) AS rows_out,
    count(*) FILTER (coordinated) AS coordinated_rows
FROM us_flag_buys
UNION ALL
SELECT 'fi', (SELECT count(*) FROM fi_trades), count(*), count(*) FILTER (coordinated) FROM fi_flag_buys
