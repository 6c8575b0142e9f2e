-- uses: quotes
SELECT series_id, seq, ts, kvt_usd, kau_usd, kag_usd, c1usd_usd, outcome <> 'ok' AS is_fallback
FROM quotes
