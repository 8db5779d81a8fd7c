-- uses: us_rows, us_owner_families
WITH bought AS (
    SELECT DISTINCT issuer, filing_day, family
    FROM us_rows JOIN us_owner_families USING (party)
    WHERE side = 'buy' AND issuer IS NOT NULL AND filing_day IS NOT NULL
), spans AS (
    SELECT issuer, count(DISTINCT family) AS families, min(filing_day) AS first_day, max(filing_day) AS last_day
    FROM bought
    GROUP BY issuer
), issuers AS (
    SELECT issuer, families,
        (SELECT count(DISTINCT filing_day) FROM us_rows WHERE filing_day BETWEEN first_day AND last_day) AS d
    FROM spans
), habits AS (
    SELECT issuer, family, count(*)::DOUBLE AS k, list(filing_day) AS days FROM bought GROUP BY issuer, family
), sums AS (
    SELECT issuer, families, d AS filing_days, sum(len(list_intersect(a.days, b.days)))::BIGINT AS observed_pairs,
        sum(a.k * b.k) / d AS expected_pairs,
        sum(a.k * b.k * (d - a.k) * (d - b.k)) / nullif(d * d * (d - 1), 0) AS spread
    FROM issuers JOIN habits a USING (issuer) JOIN habits b USING (issuer)
    WHERE a.family < b.family
    GROUP BY issuer, families, d
)
SELECT * EXCLUDE (spread), observed_pairs / expected_pairs AS lift,
    (observed_pairs - expected_pairs) / sqrt(nullif(spread, 0)) AS z_score
FROM sums
