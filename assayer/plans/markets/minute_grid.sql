-- uses: positive_ticks
WITH offers AS (
    SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(6))) AS grid_ts FROM positive_ticks
)
SELECT series_id, grid_ts, seq AS source_seq, price,
       (epoch_us(grid_ts) - epoch_us(ts)) / 1e6 AS age_seconds
FROM offers WHERE age_seconds >= 0 AND age_seconds < 300
QUALIFY n = max(n) OVER (PARTITION BY series_id, grid_ts)
