-- uses: fi_rows
SELECT row_id, party, issuer, currency, isin, pub_day, tx_day, price, volume, is_buy, is_sell FROM fi_rows
