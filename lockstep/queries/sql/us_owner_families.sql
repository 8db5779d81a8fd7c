-- uses: us_rows
WITH RECURSIVE filed AS (
    SELECT DISTINCT party, accession_url FROM us_rows WHERE is_named
), joint AS (
    SELECT a.party, b.party AS other, accession_url
    FROM filed a JOIN filed b USING (accession_url)
    WHERE a.party <> b.party
), links AS (
    SELECT DISTINCT party, other FROM joint
), reach AS (
    SELECT party, party AS other FROM filed
    UNION
    SELECT reach.party, links.other FROM reach JOIN links ON links.party = reach.other
)
SELECT party, min(other) AS family, count(*) AS family_size,
    (SELECT count(DISTINCT accession_url) FROM joint WHERE joint.party = reach.party) AS joint_filings
FROM reach
GROUP BY party
