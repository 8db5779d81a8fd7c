-- uses: us_rows
WITH buys AS (
    SELECT * FROM us_rows WHERE side = 'buy'
), states AS (
    SELECT issuer, filing_day, as_of, count(DISTINCT party) AS parties,
        parties >= 2 AND count(price) >= 2
            AND max(price) - min(price) <= greatest(0.02::DOUBLE, 0.003::DOUBLE * abs(median(price))) AS passes
    FROM buys JOIN (SELECT DISTINCT issuer, filing_day, load_day AS as_of FROM buys) USING (issuer, filing_day)
    WHERE load_day <= as_of
    GROUP BY issuer, filing_day, as_of
), ends AS (
    SELECT *,
        min(as_of) FILTER (NOT passes) OVER (PARTITION BY issuer, filing_day ORDER BY as_of DESC) AS withdrawn_on
    FROM states
)
SELECT issuer, filing_day, min(as_of) AS flagged_from, withdrawn_on, arg_min(parties, as_of) AS parties_at_start
FROM ends
WHERE passes
GROUP BY ALL
