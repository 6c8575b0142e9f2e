-- uses: signals(index_ticks), signals(good_index_ticks)
SELECT series_id, count(*) AS polls, count(*) FILTER (raw.is_fallback) AS fallbacks,
       count(raw.signal) AS raw_signals, count(clean.signal) AS clean_signals,
       count(raw.signal) FILTER (raw.signal IS DISTINCT FROM clean.signal) AS spurious,
       count(clean.signal) FILTER (raw.signal IS DISTINCT FROM clean.signal) AS hidden
FROM signals_of_index_ticks raw LEFT JOIN signals_of_good_index_ticks clean USING (series_id, seq)
GROUP BY series_id
