-- uses: index_filings
WITH days AS (
    SELECT unnest(generate_series(min(index_date), max(index_date), INTERVAL 1 DAY))::DATE AS day FROM index_lines
), counted AS (
    SELECT day AS index_date,
        'https://filings.example/Archives/edgar/daily-index/' || year(day) || '/QTR' || quarter(day)
            || strftime(day, '/form.%Y%m%d.idx') AS daily_url,
        (SELECT count(*) FROM index_lines l WHERE l.index_date = day AND line <> '') AS line_count,
        (SELECT count(*) FROM index_filings f WHERE f.index_date = day) AS entries
    FROM days
)
SELECT *, line_count > 0 AS available,
    available AND count(*) OVER newest <= 14 AND count(*) FILTER (line_count > 0) OVER newest <= 3 AS selected
FROM counted
WINDOW newest AS (ORDER BY index_date DESC)
