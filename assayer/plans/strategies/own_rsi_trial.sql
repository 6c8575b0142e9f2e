-- uses: ledger(finite_ticks), fold(smooth_steps)
WITH counts AS (
    SELECT series_id, count(signal) AS base_signals, count(own) AS own_signals,
           count(signal || own) AS shared_signals, arg_max(price, n) AS last_price
    FROM smooth_signals GROUP BY series_id
)
SELECT base.account_id, base_signals, own_signals, shared_signals,
       base.cash + base.units * last_price AS base_value,
       own.cash + own.units * last_price AS own_value
FROM counts
JOIN ledger_of_finite_ticks base ON base.series_id = counts.series_id AND base.step = base_signals
JOIN fold_of_smooth_steps own ON own.account_id = base.account_id AND own.step = own_signals
