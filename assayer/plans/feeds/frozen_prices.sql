-- uses: finite_ticks
WITH marked AS (
    SELECT *, n - row_number() OVER (PARTITION BY series_id, price ORDER BY n) AS run,
           n = max(n) OVER (PARTITION BY series_id) AS is_last
    FROM finite_ticks
)
SELECT series_id, arg_min(seq, n) AS first_seq, min(ts) AS started_at, max(ts) AS ended_at,
       count(*) AS tick_count, price, price = 155.14e0 AS is_stand_in, bool_or(is_last) AS is_open
FROM marked GROUP BY series_id, price, run HAVING count(*) >= 15
