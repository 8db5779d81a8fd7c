-- uses: fi_survivors, fi_groups
SELECT s.run, t.* EXCLUDE (loaded_at) REPLACE (s.volume AS volume, s.price AS price),
    g.parties IS NOT NULL AS coordinated, coalesce(g.parties, 0) AS coordinated_buyers,
    g.span_abs AS coord_span_abs, g.span_pct AS coord_span_pct, 'issuer-date' AS coord_basis
FROM fi_survivors s
LEFT JOIN (SELECT * FROM fi_groups WHERE verdict LIKE 'pass%') g USING (run, side, issuer, day, currency, isin)
JOIN fi_trades t ON t.row_id = s.row_id
WHERE s.side = 'buy'
