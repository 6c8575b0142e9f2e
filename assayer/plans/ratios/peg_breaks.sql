-- uses: quotes
WITH marked AS (
    SELECT *, c1usd BETWEEN 0.995e0 AND 1.005e0 AS is_pegged,
           sum(is_pegged::INT) OVER w AS run, lead(ts) OVER w AS next_ts
    FROM quotes WHERE c1usd > 0 WINDOW w AS (PARTITION BY series_id ORDER BY n)
)
SELECT series_id, arg_min(seq, n) AS first_seq, min(ts) AS started_at,
       arg_max_null(next_ts, n) AS restored_at, count(*) AS polls,
       min(c1usd) AS low, max(c1usd) AS high
FROM marked WHERE NOT is_pegged GROUP BY series_id, run
