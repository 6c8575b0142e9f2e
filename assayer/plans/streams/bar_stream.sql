-- uses: positive_ticks
WITH kept AS (
    SELECT * FROM positive_ticks
    QUALIFY max(ts) OVER (PARTITION BY series_id ORDER BY seq) <= ts + INTERVAL 600 SECONDS
)
SELECT series_id, time_bucket(INTERVAL 5 MINUTES, ts) AS bar_start,
       arg_min(price, n) AS open_price, max(price) AS high, min(price) AS low,
       arg_max(price, n) AS close_price, count(*) AS tick_count
FROM kept GROUP BY ALL
