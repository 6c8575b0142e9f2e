-- uses: quote_entries
SELECT q.series_id, q.seq, q.asset, q.ts, q.price, b.price AS base_price,
       100 * (q.price - b.price) / b.price AS change_pct, q.reported_pct
FROM quote_entries q LEFT JOIN quote_entries b
  ON b.series_id = q.series_id AND b.asset = q.asset AND b.price > 0
 AND b.ts BETWEEN q.ts - INTERVAL 25 HOURS AND q.ts - INTERVAL 24 HOURS
WHERE q.price > 0
QUALIFY row_number() OVER (PARTITION BY q.series_id, q.seq, q.asset
                           ORDER BY b.ts DESC, b.seq DESC) = 1
