-- uses: us_rows, fi_rows
WITH delays AS (
    SELECT 'us' AS market, filing_day AS day, filing_day - trade_day AS delay FROM us_rows
    UNION ALL
    SELECT 'fi', pub_day, pub_day - tx_day FROM fi_rows
), months AS (
    SELECT market, date_trunc('month', day)::DATE AS report_month, count(*) AS trades,
        count(*) FILTER (delay < 0) AS negative_delays, avg(delay) FILTER (delay >= 0) AS mean_days,
        list(delay::INT ORDER BY delay) FILTER (delay >= 0) AS sorted
    FROM delays
    WHERE delay IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (sorted),
    sorted[(len(sorted) * 50 + 99) // 100] AS p50_days,
    sorted[(len(sorted) * 95 + 99) // 100] AS p95_days,
    sorted[-1] AS max_days
FROM months
