-- uses: us_rows, us_flag_buys
WITH delivered AS (
    SELECT * FROM us_rows QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY accession_url)
), trades AS (
    SELECT row_id, party, issuer, trade_day, side, price, shares::VARCHAR::DECIMAL(28, 4) AS shares
    FROM delivered
    WHERE is_named AND issuer IS NOT NULL AND trade_day IS NOT NULL AND side IS NOT NULL
        AND shares BETWEEN 1e-4 AND 1e12
), totals AS (
    SELECT *, sum(if(side = 'buy', shares, 0)) OVER holding AS bought,
        sum(if(side = 'sell', shares, 0)) OVER holding AS sold
    FROM trades
    WINDOW holding AS (PARTITION BY party, issuer ORDER BY trade_day, side, row_id)
), covered AS (
    SELECT *, sold - greatest(max(sold - bought) OVER holding, 0) AS sold_to
    FROM totals
    WINDOW holding AS (PARTITION BY party, issuer ORDER BY trade_day, side, row_id)
), sales AS (
    SELECT *, lag(sold_to, 1, 0) OVER (PARTITION BY party, issuer ORDER BY trade_day, row_id) AS sold_from
    FROM covered
    WHERE side = 'sell'
), takings AS (
    SELECT b.row_id, s.trade_day AS sale_day, if(s.price > 0, s.price, NULL) AS sale_price,
        least(b.bought, s.sold_to) - greatest(b.bought - b.shares, s.sold_from) AS taken
    FROM totals b JOIN sales s USING (party, issuer)
    WHERE b.side = 'buy' AND taken > 0
)
SELECT t.row_id, t.party, t.issuer, t.trade_day, t.price, f.coordinated,
    coalesce(sum(taken), 0)::DOUBLE AS sold_shares, (t.shares - coalesce(sum(taken), 0))::DOUBLE AS held_shares,
    min(sale_day) AS first_sale_day, max(sale_day) AS last_sale_day,
    sum(taken::DOUBLE * sale_price) / sum(taken::DOUBLE) FILTER (sale_price IS NOT NULL) AS exit_price
FROM trades t JOIN us_flag_buys f USING (row_id) LEFT JOIN takings USING (row_id)
WHERE t.side = 'buy'
GROUP BY t.row_id, t.party, t.issuer, t.trade_day, t.price, f.coordinated, t.shares
