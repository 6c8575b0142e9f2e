-- uses: signals(finite_ticks), signals(on_time_ticks)
SELECT series_id, seq, if(whole.is_late, 'insert', 'update') AS action,
       punctual.atr AS old_atr, punctual.signal AS old_signal, whole.atr, whole.signal
FROM signals_of_finite_ticks whole
LEFT JOIN signals_of_on_time_ticks punctual USING (series_id, seq)
QUALIFY bool_or(whole.is_late) OVER (PARTITION BY series_id ORDER BY whole.n ROWS 14 PRECEDING)
