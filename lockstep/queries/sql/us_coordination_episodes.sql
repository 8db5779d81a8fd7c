-- uses: us_passing_buys
WITH gaps AS (
    SELECT *, filing_day - lag(filing_day) OVER (PARTITION BY issuer ORDER BY filing_day) AS gap
    FROM (SELECT DISTINCT issuer, filing_day FROM us_passing_buys)
), numbered AS (
    SELECT *, count(*) FILTER (gap > 14) OVER (PARTITION BY issuer ORDER BY filing_day) AS episode FROM gaps
)
SELECT issuer, min(filing_day) AS first_day, max(filing_day) AS last_day,
    count(DISTINCT filing_day) AS passing_days, count(DISTINCT party) AS parties, count(*) AS trades,
    coalesce(sum(amount), 0) AS amount
FROM us_passing_buys JOIN numbered USING (issuer, filing_day)
GROUP BY issuer, episode
