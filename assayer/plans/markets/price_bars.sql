-- uses: positive_ticks
WITH bars AS (
    SELECT series_id, bar_minutes, time_bucket(to_minutes(bar_minutes), ts) AS bar_start,
           arg_min(price, n) AS open_price, max(price) AS high, min(price) AS low,
           arg_max(price, n) AS close_price, count(*) AS tick_count
    FROM (SELECT *, unnest([5, 60, 1440]) AS bar_minutes FROM positive_ticks) GROUP BY ALL
)
SELECT *, greatest(high, lag(close_price) OVER w) - least(low, lag(close_price) OVER w)
              AS true_range
FROM bars WINDOW w AS (PARTITION BY series_id, bar_minutes ORDER BY bar_start)
