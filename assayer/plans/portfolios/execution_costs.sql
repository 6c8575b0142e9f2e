-- uses: ledger(finite_ticks), book_levels
WITH booked AS (
    SELECT account_id, f.series_id, f.seq, signal, price, greatest(qty, 0) AS wanted,
           b.seq AS book_seq
    FROM ledger_of_finite_ticks f
    LEFT JOIN (SELECT DISTINCT series_id, seq, ts FROM book_snapshots) b
      ON b.series_id = f.series_id AND b.ts BETWEEN f.ts - INTERVAL 300 SECONDS AND f.ts
    WHERE step > 0
    QUALIFY row_number() OVER (PARTITION BY account_id, f.seq ORDER BY b.ts DESC, b.seq DESC) = 1
), walked AS (
    SELECT account_id, f.seq, l.price,
           least(l.qty, greatest(0, wanted - coalesce(sum(l.qty) OVER (
               PARTITION BY account_id, f.seq ORDER BY if(side = 'ask', l.price, -l.price), l.qty
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS taken
    FROM booked f JOIN book_levels l
      ON l.series_id = f.series_id AND l.seq = book_seq AND side = if(signal = 'BUY', 'ask', 'bid')
), priced AS (
    SELECT account_id, seq, sum(taken) AS taken, sum(taken * price) AS paid FROM walked GROUP BY ALL
)
SELECT account_id, signal, count(*) AS fills, count(book_seq) AS booked_fills,
       sum(if(book_seq IS NULL, 0, wanted)) AS paper_qty, coalesce(sum(taken), 0) AS book_qty,
       coalesce(sum(paid), 0) AS book_notional, coalesce(sum(taken * price), 0) AS paper_notional
FROM booked LEFT JOIN priced USING (account_id, seq) GROUP BY ALL
