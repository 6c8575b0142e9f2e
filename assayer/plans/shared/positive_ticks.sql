-- The distinct ticks with a finite price above 0, numbered in time order.
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts, seq) AS n
FROM (SELECT DISTINCT * FROM ticks WHERE isfinite(price) AND price > 0)
