-- uses: quotes, index_ticks
SELECT q.series_id, q.seq, q.ts, q.kau AS kau_usd, i.seq AS index_seq, i.price AS index_price,
       q.kau / i.price AS premium_factor
FROM quotes q LEFT JOIN index_ticks i
  ON i.series_id = q.series_id AND NOT i.is_fallback AND i.price > 0
 AND i.ts BETWEEN q.ts - INTERVAL 300 SECONDS AND q.ts
WHERE q.kau > 0
QUALIFY row_number() OVER (PARTITION BY q.series_id, q.seq ORDER BY i.n DESC) = 1
