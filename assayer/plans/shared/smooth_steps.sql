-- The opening balances and the orders of the smoothed RSI, as input for `fold`.
-- uses: openings, smooth_signals
SELECT account_id, 0::BIGINT AS step, risk, cash, units FROM openings
UNION ALL BY NAME
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY n) AS step,
       own AS signal, price, atr
FROM smooth_signals JOIN openings USING (series_id) WHERE own IS NOT NULL
