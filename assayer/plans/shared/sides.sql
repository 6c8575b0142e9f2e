-- The input's ratios with their moving averages, their side and the latest earlier side.
-- uses: $input
WITH sided AS (
    SELECT *,
           list_reduce(list(ratio) OVER (w ROWS 4 PRECEDING), lambda a, b: a + b) / 5 AS fast_ma,
           list_reduce(list(ratio) OVER (w ROWS 19 PRECEDING), lambda a, b: a + b) / 20 AS slow_ma,
           CASE WHEN row_number() OVER w < 20 THEN NULL
                WHEN fast_ma - slow_ma > 1e-9 * slow_ma THEN 'BUY'
                WHEN slow_ma - fast_ma > 1e-9 * slow_ma THEN 'SELL' END AS signal
    FROM $input WINDOW w AS (PARTITION BY series_id, pair ORDER BY n)
)
SELECT *, lag(signal IGNORE NULLS) OVER (PARTITION BY series_id, pair ORDER BY n) AS previous
FROM sided
