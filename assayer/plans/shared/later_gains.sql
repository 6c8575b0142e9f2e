-- Every signal with the gain, in ATRs, at each later tick of its series.
-- uses: signals(finite_ticks)
SELECT s.series_id, s.seq, t.seq AS later_seq, t.price AS later_price, t.n - s.n AS ahead,
       if(s.signal = 'BUY', t.price - s.price, s.price - t.price) / s.atr AS gain
FROM signals_of_finite_ticks s JOIN finite_ticks t ON t.series_id = s.series_id AND t.n > s.n
WHERE s.signal IS NOT NULL
