SELECT *, min(loaded_at) OVER filing AS first_loaded_at, count(DISTINCT loaded_at) OVER filing AS deliveries
FROM us_trades
WINDOW filing AS (PARTITION BY accession_url)
QUALIFY loaded_at = max(loaded_at) OVER filing
