-- uses: us_rows, us_group_stats
WITH grid AS (
    SELECT abs_tol::DOUBLE AS abs_tol, pct_tol::DOUBLE AS pct_tol, min_parties
    FROM unnest([0, 0.01, 0.02, 0.05]) a(abs_tol), unnest([0, 0.001, 0.003, 0.01]) p(pct_tol),
        unnest([2, 3, 5]) m(min_parties)
), sized AS (
    SELECT * FROM us_group_stats
    JOIN (SELECT issuer, filing_day, count(*) AS all_rows FROM us_rows GROUP BY ALL) USING (issuer, filing_day)
)
SELECT abs_tol, pct_tol, min_parties, count(issuer) AS passing_groups, count(DISTINCT issuer) AS issuers,
    coalesce(sum(all_rows), 0)::BIGINT AS flagged_rows
FROM grid LEFT JOIN sized
    ON parties >= min_parties AND priced_trades >= min_parties
    AND (span_abs <= abs_tol OR span_abs <= pct_tol * abs(median_price))
GROUP BY ALL
