-- uses: signals(finite_ticks)
SELECT series_id, seq, ts, price, abs(change) AS true_range, atr,
       least(n, 100)::INT AS history_size, atr > 0 AS is_ready
FROM signals_of_finite_ticks
