-- uses: log(finite_ticks)
SELECT account_id, timestamp::DATE AS day,
       count(*) FILTER (signal = 'BUY') AS buys, count(*) FILTER (signal = 'SELL') AS sells,
       sum(if(signal = 'BUY', notional, 0)) AS spent,
       sum(if(signal = 'SELL', notional, 0)) AS received,
       arg_max(c1usd, n) AS cash, arg_max(kau_grams, n) AS units,
       arg_max(c1usd + kau_grams * kau_price, n) AS closing_value
FROM log_of_finite_ticks GROUP BY ALL
