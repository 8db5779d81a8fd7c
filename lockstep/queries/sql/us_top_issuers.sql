-- uses: us_passing_buys
WITH months AS (
    SELECT date_trunc('month', filing_day)::DATE AS filing_month, issuer,
        count(DISTINCT filing_day) AS passing_days, count(DISTINCT party) AS parties,
        coalesce(sum(amount), 0) AS amount
    FROM us_passing_buys
    GROUP BY ALL
)
SELECT filing_month,
    row_number() OVER (PARTITION BY filing_month ORDER BY passing_days DESC, parties DESC, issuer)::INT AS place,
    issuer, passing_days, parties, amount
FROM months
QUALIFY place <= 10
