-- uses: signals(finite_ticks)
SELECT series_id, seq, ts, price, atr, rsi, signal FROM signals_of_finite_ticks
