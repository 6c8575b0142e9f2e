-- uses: quotes, index_ticks
WITH carried AS (
    SELECT *, arg_max({'price': price, 'ts': ts}, n) FILTER (NOT is_fallback)
                  OVER (PARTITION BY series_id ORDER BY n) AS good
    FROM index_ticks
)
SELECT i.series_id, i.seq, i.ts,
       CASE WHEN NOT is_fallback THEN 'index' WHEN q.kau IS NOT NULL THEN 'quote'
            WHEN good IS NOT NULL THEN 'carried' ELSE 'constant' END AS source,
       if(is_fallback, coalesce(q.kau, good.price, price), price) AS price,
       if(is_fallback, coalesce(q.ts, good.ts), i.ts) AS price_ts
FROM carried i LEFT JOIN quotes q
  ON q.series_id = i.series_id AND q.kau > 0 AND q.ts BETWEEN i.ts - INTERVAL 300 SECONDS AND i.ts
QUALIFY row_number() OVER (PARTITION BY i.series_id, i.seq ORDER BY q.n DESC) = 1
