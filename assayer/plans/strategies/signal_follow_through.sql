-- uses: later_gains
SELECT coalesce(asset, 'unknown') AS asset, signal, ahead::INT AS horizon, count(*) AS signals,
       count(*) FILTER (gain > 0) AS wins, count(*) FILTER (gain < 0) AS losses,
       avg(gain) AS mean_gain, median(gain) AS median_gain
FROM later_gains JOIN signals_of_finite_ticks USING (series_id, seq)
LEFT JOIN feeds USING (series_id)
WHERE ahead IN (1, 8, 60) GROUP BY 1, 2, 3
