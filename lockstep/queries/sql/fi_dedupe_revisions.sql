-- uses: fi_survivors
SELECT row_id, issuer, party, pub_day, price, volume, status, status_rank, copies
FROM fi_survivors
WHERE run = 'usual' AND side = 'buy'
