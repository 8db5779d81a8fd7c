-- uses: us_rows
SELECT row_id, party, issuer, trade_day, filing_day, price, shares, amount, side FROM us_rows
