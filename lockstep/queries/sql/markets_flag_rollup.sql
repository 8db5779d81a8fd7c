-- uses: us_rows, us_flag_buys, stream_fi_flags
WITH flagged AS (
    SELECT 'us' AS source, filing_day AS day, r.issuer, coordinated FROM us_rows r JOIN us_flag_buys USING (row_id)
    UNION ALL
    SELECT 'fi', pub_day, issuer, coordinated FROM stream_fi_flags
), dated AS (
    SELECT *, coalesce(strftime(day, '%Y-%m'), 'unknown') AS label FROM flagged
)
SELECT coalesce(source, 'all') AS market, coalesce(label, 'all') AS period, count(*) AS row_count,
    count(*) FILTER (coordinated) AS coordinated_rows,
    count(DISTINCT (source, issuer)) FILTER (coordinated) AS flagged_issuers,
    coordinated_rows / nullif(row_count, 0) AS coordinated_share
FROM dated
GROUP BY ROLLUP (source, label)
