-- uses: quotes
WITH complete AS (
    SELECT series_id, ts AS quote_ts, kvt_usd, kau_usd, kag_usd,
           kvt / kau AS kvt_kau_ratio, kvt / kag AS kvt_kag_ratio
    FROM quotes WHERE kvt > 0 AND kau > 0 AND kag > 0
    QUALIFY n = max(n) OVER (PARTITION BY series_id)
), newest AS (
    SELECT series_id, seq AS last_seq, ts AS last_ts, outcome = 'ok' AS last_ok
    FROM quotes QUALIFY n = max(n) OVER (PARTITION BY series_id)
)
SELECT * FROM newest LEFT JOIN complete USING (series_id)
