-- uses: signals(on_time_ticks)
SELECT series_id, seq, ts, price, atr, rsi, signal FROM signals_of_on_time_ticks
