-- A run is some failed polls and the good one that ends them.
-- uses: decode_index_price
WITH runs AS (
    SELECT *,
           count(*) FILTER (NOT is_fallback) OVER (PARTITION BY series_id ORDER BY seq DESC) AS run
    FROM decode_index_price
)
SELECT series_id, seq, ts, if(is_fallback, 'down', 'up') AS alert,
       count(cause) OVER (PARTITION BY series_id, run ORDER BY seq) AS failures
FROM runs QUALIFY if(is_fallback, failures = 3, failures >= 3)
