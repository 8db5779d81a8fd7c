-- uses: fi_rows, fi_flag_buys
SELECT row_id, r.issuer, party, pub_day, r.price, r.volume, r.status,
    coordinated, coordinated_buyers, coord_span_abs, coord_span_pct, coord_basis
FROM fi_rows r JOIN fi_flag_buys USING (row_id)
