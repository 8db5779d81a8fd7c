-- Every US trade with its text and its typed values. RE2's \s is ASCII only, hence the \pZ.
WITH trimmed AS (
    SELECT row_id,
        regexp_replace(
            COLUMNS(['buyer', 'ticker', 'trade_date', 'filing_date', 'price', 'shares', 'transaction_code']),
            '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM us_trades
), numbers AS (
    SELECT row_id,
        TRY_CAST(
            regexp_extract(COLUMNS(['price', 'shares']), '^[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?$') AS DOUBLE)
    FROM trimmed
), typed AS (
    SELECT row_id, us_trades.issuer, accession_url, loaded_at,
        coalesce(upper(trimmed.buyer), 'NAN') AS party,
        upper(trimmed.ticker) AS symbol,
        TRY_CAST(regexp_extract(trimmed.trade_date, '^\d{4}-\d\d-\d\d') AS DATE) AS trade_day,
        TRY_CAST(regexp_extract(trimmed.filing_date, '^\d{4}-\d\d-\d\d') AS DATE) AS filing_day,
        CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS load_day,
        CASE WHEN isfinite(numbers.price) THEN numbers.price END AS price,
        CASE WHEN isfinite(numbers.shares) THEN numbers.shares END AS shares,
        upper(trimmed.transaction_code) AS code
    FROM us_trades JOIN trimmed USING (row_id) JOIN numbers USING (row_id)
)
SELECT *,
    party NOT IN ('NAN', '') AS is_named,
    CASE WHEN price > 0 AND shares > 0 THEN price * shares END AS amount,
    CASE WHEN code IN ('P', 'A', 'C') THEN 'buy' WHEN code IN ('S', 'D', 'F') THEN 'sell' END AS side
FROM typed
