-- uses: us_rows, us_flag_buys
WITH aged AS (
    SELECT *, load_day >= max(load_day) OVER () - 2 AS is_new FROM us_rows
), earlier AS (
    SELECT issuer, filing_day, count(DISTINCT party) AS parties, max(price) - min(price) AS span
    FROM aged
    WHERE side = 'buy' AND NOT is_new
    GROUP BY issuer, filing_day
    HAVING parties >= 2 AND count(price) >= 2
        AND span <= greatest(0.02::DOUBLE, 0.003::DOUBLE * abs(median(price)))
)
SELECT row_id, aged.issuer, filing_day, coordinated, coordinated_buyers, coord_span_abs, coord_span_pct,
    coord_basis, CASE WHEN NOT is_new THEN parties IS NOT NULL END AS was_coordinated,
    CASE
        WHEN is_new THEN 'inserted'
        WHEN coalesce(parties, 0) <> coordinated_buyers OR span IS DISTINCT FROM coord_span_abs THEN 'updated'
        ELSE 'kept'
    END AS outcome
FROM aged LEFT JOIN earlier USING (issuer, filing_day) JOIN us_flag_buys USING (row_id)
