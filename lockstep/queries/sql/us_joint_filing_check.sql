-- uses: us_passing_buys
WITH counted AS (
    SELECT *, count(DISTINCT party) OVER (PARTITION BY issuer, filing_day, accession_url) AS in_filing
    FROM us_passing_buys
)
SELECT issuer, filing_day, count(DISTINCT party) AS parties, count(DISTINCT accession_url) AS filings,
    max(in_filing) AS largest_filing_parties, max(in_filing) = count(DISTINCT party) AS one_filing_covers_all,
    bool_and(code = 'A') AS grants_only
FROM counted
GROUP BY ALL
