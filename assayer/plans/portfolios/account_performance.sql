-- uses: log(finite_ticks)
WITH peaks AS (
    SELECT *, max(portfolio_value) OVER (PARTITION BY account_id ORDER BY n) AS peak
    FROM log_of_finite_ticks
)
SELECT account_id, count(signal) AS signals,
       coalesce(arg_max(c1usd, n), o.cash) AS cash,
       coalesce(arg_max(kau_grams, n), o.units) AS units,
       arg_max(portfolio_value, n) AS final_value,
       o.cash + o.units * arg_max(kau_price, n) AS hold_value,
       min(portfolio_value / peak) FILTER (peak > 0) AS worst_of_peak
FROM openings o LEFT JOIN peaks USING (account_id)
GROUP BY account_id, o.cash, o.units
