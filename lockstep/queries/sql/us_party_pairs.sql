-- uses: us_passing_buys
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY party) AS own_groups
    FROM (SELECT DISTINCT issuer, filing_day, party FROM us_passing_buys WHERE is_named)
)
SELECT a.party AS party_a, b.party AS party_b, count(*) AS shared_groups, count(DISTINCT issuer) AS issuers,
    min(filing_day) AS first_day, max(filing_day) AS last_day,
    count(*) / (max(a.own_groups) + max(b.own_groups) - count(*)) AS overlap
FROM members a JOIN members b USING (issuer, filing_day)
WHERE a.party < b.party
GROUP BY ALL
