-- uses: finite_ticks
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT series_id, seq, ts, n,
           price - lag(price) OVER (PARTITION BY series_id ORDER BY n) AS change,
           greatest(change, 0) AS rise, greatest(-change, 0) AS fall
    FROM finite_ticks
), smoothed AS (
    SELECT series_id, max(n) AS n, sum(rise) / 14 AS avg_rise, sum(fall) / 14 AS avg_fall
    FROM moves WHERE n <= 15 GROUP BY series_id HAVING count(*) = 15
    UNION ALL
    SELECT m.series_id, m.n, (13 * avg_rise + rise) / 14, (13 * avg_fall + fall) / 14
    FROM smoothed s JOIN moves m ON m.series_id = s.series_id AND m.n = s.n + 1
)
SELECT series_id, seq, ts, avg_rise + avg_fall AS smooth_atr,
       if(smooth_atr < 1e-12, 50, 100 * avg_rise / smooth_atr) AS smooth_rsi
FROM smoothed JOIN moves USING (series_id, n)
