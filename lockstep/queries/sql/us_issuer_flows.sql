-- uses: us_rows, us_flag_directional
WITH months AS (
    SELECT r.issuer, date_trunc('month', filing_day)::DATE AS filing_month,
        coalesce(sum(amount) FILTER (side = 'buy'), 0) AS bought,
        coalesce(sum(amount) FILTER (side = 'sell'), 0) AS sold,
        coalesce(sum(amount) FILTER (coordinated_buy), 0) AS coordinated_bought,
        coalesce(sum(amount) FILTER (coordinated_sell), 0) AS coordinated_sold
    FROM us_rows r JOIN us_flag_directional USING (row_id)
    WHERE r.issuer IS NOT NULL AND filing_day IS NOT NULL AND side IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(bought) OVER so_far AS bought_to_date, sum(sold) OVER so_far AS sold_to_date
FROM months
WINDOW so_far AS (PARTITION BY issuer ORDER BY filing_month)
