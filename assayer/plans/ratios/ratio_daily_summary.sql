-- uses: pair_ratios
WITH weighed AS (
    SELECT *, ts::DATE AS day,
           lead(ts, 1, ts) OVER (PARTITION BY series_id, pair, ts::DATE ORDER BY n) AS next_ts,
           least((epoch_us(next_ts) - epoch_us(ts)) / 1e6, 300) AS weight
    FROM pair_ratios
)
SELECT series_id, pair, day, count(*) AS polls, arg_min(ratio, n) AS first_ratio,
       arg_max(ratio, n) AS last_ratio, min(ratio) AS low, max(ratio) AS high,
       median(ratio) AS median_ratio,
       sum(ratio * weight) / nullif(sum(weight), 0) AS weighted_ratio
FROM weighed GROUP BY ALL
