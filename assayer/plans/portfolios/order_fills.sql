-- uses: position_size
WITH amounts AS (
    SELECT account_id, seq, wanted, o.signal = 'BUY' AS buys,
           if(buys, wanted * price > cash, wanted > units) AS capped,
           if(capped, if(buys, cash / price, units), wanted) AS qty,
           if(capped AND buys, cash, qty * price) AS notional,
           if(buys, cash - notional, cash + notional) AS cash_after,
           if(buys, units + qty, units - qty) AS units_after
    FROM (SELECT DISTINCT * FROM order_requests) o JOIN position_size USING (account_id, seq)
    WHERE wanted IS NOT NULL AND NOT (buys AND capped AND price = 0)
)
SELECT account_id, seq,
       CASE WHEN capped THEN 'capped' WHEN NOT capped THEN 'filled' ELSE 'rejected' END AS result,
       amounts.wanted, qty, notional, cash_after, units_after
FROM position_size LEFT JOIN amounts USING (account_id, seq)
