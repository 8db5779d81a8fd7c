-- uses: us_rows
WITH traded AS (
    SELECT DISTINCT party, issuer FROM us_rows WHERE is_named
), trigrams AS (
    SELECT *, count(*) OVER (PARTITION BY party) AS size
    FROM (
        SELECT DISTINCT party, substring(party, start, 3) AS trigram
        FROM (SELECT party, unnest(range(1, length(party) - 1)) AS start FROM traded)
    )
), pairs AS (
    SELECT a.party AS party_a, b.party AS party_b, count(*) / (a.size + b.size - count(*)) AS similarity
    FROM trigrams a JOIN trigrams b USING (trigram)
    WHERE a.party < b.party
    GROUP BY a.party, b.party, a.size, b.size
)
SELECT *,
    EXISTS (FROM traded a JOIN traded b USING (issuer) WHERE a.party = party_a AND b.party = party_b) AS same_issuer
FROM pairs
WHERE similarity >= 0.8::DOUBLE
