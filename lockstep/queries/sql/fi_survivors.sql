-- uses: fi_rows
-- One row per trade and side, in three runs: the usual one, with History, and by transaction day.
WITH sided AS (
    SELECT 'buy' AS side, * FROM fi_rows WHERE is_buy
    UNION ALL
    SELECT 'sell', * FROM fi_rows WHERE is_sell
), runs AS (
    SELECT 'usual' AS run, pub_day AS day, status_rank AS preference, * FROM sided WHERE NOT is_history
    UNION ALL
    SELECT 'history', pub_day, status_rank, * FROM sided
    UNION ALL
    SELECT 'transaction', tx_day, 0, * FROM sided
)
SELECT *, count(*) OVER trade AS copies
FROM runs
WINDOW trade AS (PARTITION BY run, side, issuer, day, tx_date, party, price, volume, currency, isin, instrument)
QUALIFY row_number() OVER (trade ORDER BY preference DESC, row_id) = 1
