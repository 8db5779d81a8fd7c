SELECT to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start, count(*) AS response_count,
    count(*) FILTER (status = 200 AND content_type ILIKE '%xml%' AND body <> '') AS usable_xml,
    count(*) FILTER (status = 404) AS not_found,
    count(*) FILTER (status IS NULL OR status IN (429, 500, 502, 503, 504)) AS transient_errors,
    response_count - usable_xml - not_found - transient_errors AS others
FROM responses
GROUP BY hour_start
