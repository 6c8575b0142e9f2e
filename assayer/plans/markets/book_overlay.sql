-- uses: quotes, book_levels
WITH books AS (
    SELECT series_id, seq, ts,
           max(price) FILTER (side = 'bid') AS best_bid,
           min(price) FILTER (side = 'ask') AS best_ask,
           sum(if(side = 'bid', qty, 0)) AS bid_qty, sum(if(side = 'ask', qty, 0)) AS ask_qty
    FROM (SELECT DISTINCT series_id, seq, ts FROM book_snapshots)
    LEFT JOIN book_levels USING (series_id, seq, ts) GROUP BY ALL
)
SELECT q.series_id, q.seq, q.ts, kvt / kau AS kvt_kau_ratio, b.seq AS book_seq,
       best_bid, best_ask, bid_qty, ask_qty
FROM quotes q LEFT JOIN books b
  ON b.series_id = q.series_id AND b.ts BETWEEN q.ts - INTERVAL 300 SECONDS AND q.ts
WHERE kvt > 0 AND kau > 0
QUALIFY row_number() OVER (PARTITION BY q.series_id, q.seq ORDER BY b.ts DESC, b.seq DESC) = 1
