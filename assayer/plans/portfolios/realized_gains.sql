-- uses: ledger(finite_ticks)
WITH lots AS (
    SELECT l.*, if(step = 0, units, if(signal = 'BUY', qty, 0)) AS lot,
           coalesce(l.price, t.price) AS lot_price
    FROM ledger_of_finite_ticks l JOIN finite_ticks t ON t.series_id = l.series_id AND t.n = 1
), queued AS (
    SELECT *,
           coalesce(sum(lot) OVER (PARTITION BY account_id ORDER BY step
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead,
           sum(if(signal = 'SELL', qty, 0)) OVER (PARTITION BY account_id) AS sold
    FROM lots
)
SELECT account_id, max(sold) AS units_sold, sum(if(signal = 'SELL', notional, 0)) AS proceeds,
       sum(lot_price * least(lot, greatest(sold - ahead, 0))) AS cost_basis
FROM queued GROUP BY account_id HAVING min(lot) >= 0 AND min(qty) >= 0
