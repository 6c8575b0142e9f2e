-- uses: fold(resumed_steps)
WITH counted AS (
    SELECT *, count(signal) OVER (PARTITION BY series_id ORDER BY n) AS step,
           step - (signal IS NOT NULL)::INT AS step_before
    FROM signals_of_resumed_prices WHERE n > 0
)
SELECT post.account_id, t.seq, t.ts AS timestamp, post.cash AS c1usd, post.units AS kau_grams,
       t.price AS kau_price, t.signal, pre.cash + pre.units * t.price AS portfolio_value, t.atr
FROM counted t
JOIN fold_of_resumed_steps post ON post.account_id = t.series_id AND post.step = t.step
JOIN fold_of_resumed_steps pre ON pre.account_id = t.series_id AND pre.step = t.step_before
