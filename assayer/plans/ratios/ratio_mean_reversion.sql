-- uses: pair_ratios
WITH steps AS (
    SELECT *, ln(lag(ratio) OVER w) AS x, ln(ratio) AS y
    FROM pair_ratios WINDOW w AS (PARTITION BY series_id, pair ORDER BY n)
    QUALIFY ts <= lag(ts) OVER w + INTERVAL 300 SECONDS
)
SELECT series_id, pair, count(*) AS samples, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept,
       CASE WHEN slope > 0 AND slope < 0.9999 THEN ln(0.5) / ln(slope) END AS half_life
FROM steps GROUP BY series_id, pair HAVING samples >= 30 AND max(x) - min(x) > 1e-9
