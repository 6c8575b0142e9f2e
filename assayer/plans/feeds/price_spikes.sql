-- uses: finite_ticks
SELECT series_id, seq, ts, price,
       median(price) OVER (PARTITION BY series_id ORDER BY n
                           ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS baseline,
       price / baseline AS factor
FROM finite_ticks QUALIFY n > 15 AND baseline > 0 AND abs(price - baseline) > 3e-2 * baseline
