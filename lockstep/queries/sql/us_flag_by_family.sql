-- uses: us_passing_buys, us_owner_families
SELECT issuer, filing_day, count(DISTINCT party) AS parties,
    count(DISTINCT coalesce(family, party)) AS families, families >= 2 AS independent
FROM us_passing_buys LEFT JOIN us_owner_families USING (party)
GROUP BY issuer, filing_day
