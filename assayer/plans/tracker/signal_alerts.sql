-- uses: breakout_signal
SELECT series_id, seq, ts, asset, signal, price, atr
FROM breakout_signal LEFT JOIN feeds USING (series_id) WHERE signal IS NOT NULL
