-- uses: us_rows, us_groups
WITH passing AS (SELECT * FROM us_groups WHERE basis = 'filing' AND verdict LIKE 'pass%')
SELECT t.* EXCLUDE (loaded_at),
    b.parties IS NOT NULL AS coordinated_buy, coalesce(b.parties, 0) AS coordinated_buy_parties,
    b.span_abs AS coord_buy_span_abs, b.span_pct AS coord_buy_span_pct,
    if(coordinated_buy, 'issuer-filing-date', '') AS coord_buy_basis,
    s.parties IS NOT NULL AS coordinated_sell, coalesce(s.parties, 0) AS coordinated_sell_parties,
    s.span_abs AS coord_sell_span_abs, s.span_pct AS coord_sell_span_pct,
    if(coordinated_sell, 'issuer-filing-date', '') AS coord_sell_basis,
    coordinated_buy AS coordinated, coordinated_buy_parties AS coordinated_buyers,
    b.span_abs AS coord_span_abs, b.span_pct AS coord_span_pct, coord_buy_basis AS coord_basis
FROM us_trades t
JOIN us_rows r ON r.row_id = t.row_id
LEFT JOIN passing b ON b.side = 'buy' AND b.side = r.side AND b.issuer = r.issuer AND b.day = r.filing_day
LEFT JOIN passing s ON s.side = 'sell' AND s.side = r.side AND s.issuer = r.issuer AND s.day = r.filing_day
