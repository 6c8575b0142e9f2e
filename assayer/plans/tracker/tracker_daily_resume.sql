-- uses: ledger(finite_ticks)
WITH closing AS (
    SELECT account_id, series_id, arg_max(cash, step) AS cash, arg_max(units, step) AS units
    FROM ledger_of_finite_ticks GROUP BY ALL
), history AS (
    SELECT series_id, count(*) AS ticks_seen, arg_max(seq, n) AS last_seq,
           list(price ORDER BY n)[greatest(count(*) - 99, 1):] AS recent_prices
    FROM finite_ticks GROUP BY series_id
)
SELECT account_id, cash, units, coalesce(ticks_seen, 0) AS ticks_seen, last_seq,
       coalesce(recent_prices, []) AS recent_prices
FROM closing LEFT JOIN history USING (series_id)
