-- uses: us_rows, us_groups
SELECT t.* EXCLUDE (loaded_at),
    g.parties IS NOT NULL AS coordinated, coalesce(g.parties, 0) AS coordinated_buyers,
    g.span_abs AS coord_span_abs, g.span_pct AS coord_span_pct, 'issuer-trade-date' AS coord_basis
FROM us_trades t
JOIN us_rows r ON r.row_id = t.row_id
LEFT JOIN us_groups g
    ON g.basis = 'trade' AND g.side = 'buy' AND g.verdict LIKE 'pass%'
    AND g.issuer = r.issuer AND g.day = r.trade_day
