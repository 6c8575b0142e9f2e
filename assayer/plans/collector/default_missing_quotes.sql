-- uses: quotes
SELECT series_id, seq, ts, kvt_usd, kau_usd, kag_usd, c1usd_usd,
       (4 - list_count([kvt, kau, kag, c1usd]))::INT AS defaulted
FROM quotes WHERE outcome = 'ok'
