-- The ticks with their signal, and the `own` one that the smoothed RSI gives.
-- uses: signals(finite_ticks), smoothed_indicators
SELECT series_id, n, price, atr, signal,
       CASE WHEN atr > 0 AND price > high AND smooth_rsi > 60 + 1e-6 THEN 'BUY'
            WHEN atr > 0 AND price < low AND smooth_rsi < 40 - 1e-6 THEN 'SELL' END AS own
FROM signals_of_finite_ticks LEFT JOIN smoothed_indicators USING (series_id, seq)
