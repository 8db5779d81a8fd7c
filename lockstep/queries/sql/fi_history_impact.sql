-- uses: fi_groups
SELECT issuer, day AS pub_day, currency, isin, if(kept.verdict LIKE 'pass%', 'gained', 'lost') AS effect,
    coalesce(usual.parties, 0) AS parties, kept.parties AS parties_with_history,
    usual.span_abs, kept.span_abs AS span_with_history
FROM (SELECT * FROM fi_groups WHERE run = 'history') kept
LEFT JOIN (SELECT * FROM fi_groups WHERE run = 'usual') usual USING (side, issuer, day, currency, isin)
WHERE side = 'buy' AND (kept.verdict LIKE 'pass%') <> coalesce(usual.verdict LIKE 'pass%', false)
