-- uses: index_candidates
SELECT index_date,
    CASE WHEN length(cik) >= 7 THEN 'accepted' WHEN cik <> '' THEN 'short_cik' ELSE 'malformed' END AS verdict,
    count(*) AS line_count, count(DISTINCT line) AS distinct_lines
FROM index_candidates
GROUP BY ALL
