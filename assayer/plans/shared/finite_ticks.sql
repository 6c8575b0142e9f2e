-- The distinct ticks with a finite price, numbered in time order and marked if they arrived late.
SELECT *,
       row_number() OVER (PARTITION BY series_id ORDER BY ts, seq) AS n,
       ts < max(ts) OVER (PARTITION BY series_id ORDER BY seq) AS is_late
FROM (SELECT DISTINCT * FROM ticks WHERE isfinite(price))
