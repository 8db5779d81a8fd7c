-- uses: us_rows, us_group_stats
SELECT t.* EXCLUDE (loaded_at),
    g.parties IS NOT NULL AS coordinated, coalesce(g.parties, 0) AS coordinated_buyers,
    g.span_abs AS coord_span_abs, g.span_pct AS coord_span_pct, 'issuer-filing-date' AS coord_basis
FROM us_trades t
JOIN us_rows r ON r.row_id = t.row_id
LEFT JOIN us_group_stats g ON g.issuer = r.issuer AND g.filing_day = r.filing_day AND g.verdict LIKE 'pass%'
