-- uses: pair_ratios
SELECT series_id, pair, seq, ts, ratio, count(*) OVER w AS samples,
       avg(ratio) OVER w AS window_mean, stddev_samp(ratio) OVER w AS window_sd,
       (ratio - window_mean) / window_sd AS zscore, if(zscore > 0, 'rich', 'cheap') AS stance
FROM pair_ratios
WINDOW w AS (PARTITION BY series_id, pair ORDER BY epoch_us(ts)
             RANGE BETWEEN 3600000000 PRECEDING AND 1 PRECEDING)
QUALIFY samples >= 14 AND window_sd > 1e-9 * window_mean AND abs(zscore) > 2
