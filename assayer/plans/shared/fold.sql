-- Each account's balances at each of the input's steps. Step 0 has the opening cash, units and
-- risk; every later one is an order with signal, price and atr.
-- uses: $input
WITH RECURSIVE fold AS (
    SELECT account_id, step, risk, cash, units FROM $input WHERE step = 0
    UNION ALL
    SELECT account_id, step, risk, if(signal = 'BUY', cash - paid, cash + paid),
           if(signal = 'BUY', units + traded, units - traded)
    FROM (
        SELECT f.account_id, s.step, s.signal, f.risk, f.cash, f.units,
               f.cash * f.risk / s.atr AS wanted,
               s.signal = 'BUY' AND wanted * s.price > f.cash AS all_in,
               CASE WHEN all_in THEN if(s.price = 0, 0, f.cash / s.price)
                    WHEN s.signal = 'SELL' THEN least(wanted, f.units) ELSE wanted END AS traded,
               if(all_in AND s.price <> 0, f.cash, traded * s.price) AS paid
        FROM fold f JOIN $input s ON s.account_id = f.account_id AND s.step = f.step + 1
    )
)
SELECT * FROM fold
