-- uses: quotes
WITH sourced AS (
    SELECT series_id, seq, ts,
           arg_max({'price': kvt, 'ts': ts, 'seq': seq}, n) FILTER (kvt > 0) OVER w AS token,
           arg_max({'price': kau, 'ts': ts, 'seq': seq}, n) FILTER (kau > 0) OVER w AS gold,
           arg_max({'price': kag, 'ts': ts, 'seq': seq}, n) FILTER (kag > 0) OVER w AS silver
    FROM quotes WINDOW w AS (PARTITION BY series_id ORDER BY n)
)
SELECT series_id, seq, ts, token.price AS kvt_usd, gold.price AS kau_usd, silver.price AS kag_usd,
       kvt_usd / kau_usd AS kvt_kau_ratio, kvt_usd / kag_usd AS kvt_kag_ratio,
       if(token.seq <> seq, 1, 0) + if(gold.seq <> seq, 1, 0) + if(silver.seq <> seq, 1, 0)
           AS carried,
       (epoch_us(ts) - epoch_us(least(token.ts, gold.ts, silver.ts))) / 1e6 AS age_seconds
FROM sourced
