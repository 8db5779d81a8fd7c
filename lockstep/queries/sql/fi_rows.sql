-- Every register row with its typed values.
WITH trimmed AS (
    SELECT row_id,
        regexp_replace(
            COLUMNS(['buyer', 'associated', 'pub_date', 'tx_date', 'status']), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM fi_trades
), days AS (
    SELECT row_id,
        CAST(try_strptime(
            regexp_extract(
                COLUMNS(['pub_date', 'tx_date']),
                '^(\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?|\d\d?-\d\d?-\d{4})([\s\pZT]|$)', 1),
            ['%d/%m/%Y', '%d-%m-%Y', '%Y-%m-%d']) AS DATE)
    FROM trimmed
), numbers AS (
    SELECT row_id,
        TRY_CAST(replace(
            regexp_extract(regexp_replace(COLUMNS(['price', 'volume']), '[ \xA0]', '', 'g'), '-?\d+([.,]\d+)?'),
            ',', '.') AS DOUBLE)
    FROM fi_trades
)
SELECT row_id, t.issuer, t.currency, t.isin, t.instrument, t.tx_date, t.status,
    coalesce(upper(trimmed.buyer), '')
        || CASE WHEN t.associated <> '' THEN ' / ' || upper(trimmed.associated) ELSE '' END AS party,
    days.pub_date AS pub_day, days.tx_date AS tx_day, numbers.price, numbers.volume,
    CAST(make_timestamp(epoch_us(loaded_at)) AS DATE) AS load_day,
    coalesce(regexp_matches(nature, '(?i)acquisition|purchase|förvärv|köp'), false) AS is_buy,
    coalesce(regexp_matches(nature, '(?i)sale|disposal|försälj|avyttr'), false) AS is_sell,
    coalesce(lower(t.status) = 'history', false) AS is_history,
    lower(trimmed.status) AS status_word,
    CASE status_word WHEN 'revised' THEN 2 WHEN 'notification' THEN 1 ELSE 0 END AS status_rank
FROM fi_trades t JOIN trimmed USING (row_id) JOIN days USING (row_id) JOIN numbers USING (row_id)
