-- The recovered balances and the orders after them, as input for `fold`.
-- uses: openings, signals(resumed_prices)
SELECT account_id, 0::BIGINT AS step, risk, c1usd AS cash, kau_grams AS units
FROM handovers JOIN openings USING (account_id)
UNION ALL BY NAME
SELECT series_id AS account_id, row_number() OVER (PARTITION BY series_id ORDER BY n) AS step,
       signal, price, atr
FROM signals_of_resumed_prices WHERE n > 0 AND signal IS NOT NULL
