-- uses: fi_rows, fi_group_stats
WITH matched AS (
    SELECT row_id, side, parties, span_abs, span_pct
    FROM fi_rows JOIN fi_group_stats USING (issuer, pub_day, currency, isin)
    WHERE verdict LIKE 'pass%' AND if(side = 'buy', is_buy, is_sell)
)
SELECT t.* EXCLUDE (loaded_at),
    b.parties IS NOT NULL AS coordinated_buy, coalesce(b.parties, 0) AS coordinated_buy_parties,
    b.span_abs AS coord_buy_span_abs, b.span_pct AS coord_buy_span_pct,
    if(coordinated_buy, 'issuer-date', '') AS coord_buy_basis,
    s.parties IS NOT NULL AS coordinated_sell, coalesce(s.parties, 0) AS coordinated_sell_parties,
    s.span_abs AS coord_sell_span_abs, s.span_pct AS coord_sell_span_pct,
    if(coordinated_sell, 'issuer-date', '') AS coord_sell_basis,
    coordinated_buy AS coordinated, coordinated_buy_parties AS coordinated_buyers,
    b.span_abs AS coord_span_abs, b.span_pct AS coord_span_pct, coord_buy_basis AS coord_basis
FROM fi_trades t
LEFT JOIN matched b ON b.row_id = t.row_id AND b.side = 'buy'
LEFT JOIN matched s ON s.row_id = t.row_id AND s.side = 'sell'
