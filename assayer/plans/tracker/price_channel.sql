-- uses: finite_ticks
SELECT series_id, seq, ts, price,
       max(price) OVER (w ROWS 7 PRECEDING) AS high,
       min(price) OVER (w ROWS 7 PRECEDING) AS low,
       if(n > 8, max(price) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING), NULL) AS prior_high,
       if(n > 8, min(price) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING), NULL) AS prior_low
FROM finite_ticks WINDOW w AS (PARTITION BY series_id ORDER BY n)
