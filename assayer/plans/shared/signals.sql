-- The input's ticks with atr, rsi and signal.
-- uses: $input
WITH changed AS (
    SELECT *, price - lag(price) OVER w AS change, row_number() OVER w AS known
    FROM $input WINDOW w AS (PARTITION BY series_id ORDER BY n)
), measured AS (
    SELECT *,
           list_reduce(list(abs(change)) OVER (w ROWS 13 PRECEDING), lambda a, b: a + b) AS moved,
           list_reduce(list(greatest(change, 0)) OVER (w ROWS 13 PRECEDING), lambda a, b: a + b)
               AS risen,
           max(price) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS high,
           min(price) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS low
    FROM changed WINDOW w AS (PARTITION BY series_id ORDER BY n)
)
SELECT *,
       if(known >= 15, moved / 14, 0) AS atr,
       if(atr > 0, 100 * risen / moved, 50) AS rsi,
       CASE WHEN atr > 0 AND price > high AND rsi > 60 + 1e-6 THEN 'BUY'
            WHEN atr > 0 AND price < low AND rsi < 40 - 1e-6 THEN 'SELL' END AS signal
FROM measured
