-- uses: atr
SELECT series_id, seq, ts, price, true_range FROM atr
