-- uses: fi_rows
SELECT r.row_id, h.row_id AS history_row_id, (r.pub_day - h.pub_day)::INT AS days_later,
    h.price AS old_price, r.price AS new_price, h.volume AS old_volume, r.volume AS new_volume
FROM fi_rows r
LEFT JOIN fi_rows h
    ON h.status_word = 'history' AND h.issuer = r.issuer AND h.party = r.party
    AND h.isin IS NOT DISTINCT FROM r.isin AND h.tx_day = r.tx_day AND h.pub_day <= r.pub_day
WHERE r.status_word = 'revised'
QUALIFY row_number() OVER (PARTITION BY r.row_id ORDER BY h.pub_day DESC, h.row_id DESC) = 1
