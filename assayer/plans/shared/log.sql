-- Each account at each of the input's ticks, with its balances before and after.
-- uses: ledger($input)
WITH counted AS (
    SELECT *, count(signal) OVER (PARTITION BY series_id ORDER BY n) AS step,
           step - (signal IS NOT NULL)::INT AS step_before
    FROM signals_of_$input
)
SELECT post.account_id, t.seq, t.ts AS timestamp, post.cash AS c1usd, post.units AS kau_grams,
       t.price AS kau_price, t.signal, pre.cash + pre.units * t.price AS portfolio_value, t.atr,
       pre.units * t.price AS holding_value, t.n, post.notional
FROM counted t
JOIN ledger_of_$input post ON post.series_id = t.series_id AND post.step = t.step
JOIN ledger_of_$input pre ON pre.account_id = post.account_id AND pre.step = t.step_before
