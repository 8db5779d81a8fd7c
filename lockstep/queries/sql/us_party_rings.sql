-- uses: us_party_pairs
WITH RECURSIVE links AS (
    SELECT unnest([party_a, party_b]) AS party, unnest([party_b, party_a]) AS other
    FROM us_party_pairs
    WHERE shared_groups >= 2
), reach AS (
    SELECT party, party AS other FROM links
    UNION
    SELECT reach.party, links.other FROM reach JOIN links ON links.party = reach.other
)
SELECT party, min(other) AS ring, count(*) AS ring_size,
    (SELECT count(*) FROM links WHERE links.party = reach.party) AS links
FROM reach
GROUP BY party
