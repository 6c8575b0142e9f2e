-- An ask is measured in money and a bid in units.
-- uses: book_levels
WITH walked AS (
    SELECT *, if(side = 'ask', price, 1) AS worth, if(side = 'ask', 5000, 50) AS budget,
           if(side = 'ask', price, -price) AS turn,
           coalesce(sum(qty * worth) OVER (PARTITION BY series_id, seq, side ORDER BY turn, qty
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS used,
           least(qty, greatest(budget - used, 0) / worth) AS taken
    FROM book_levels
)
SELECT series_id, seq, if(side = 'ask', 'BUY', 'SELL') AS side, ts,
       arg_min(price, turn) AS best_price, sum(taken) AS qty, sum(taken * price) AS notional,
       sum(taken * price) / sum(taken) AS avg_price, sum(taken * worth) / budget AS filled_share
FROM walked GROUP BY series_id, seq, walked.side, ts, budget
