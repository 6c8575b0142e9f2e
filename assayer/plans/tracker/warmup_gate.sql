-- uses: atr
SELECT series_id, seq, ts, history_size, is_ready FROM atr
