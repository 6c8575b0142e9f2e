-- uses: quotes
WITH marked AS (
    SELECT *, count(*) FILTER (outcome = 'ok') OVER w AS run, lead(ts) OVER w AS next_ts
    FROM quotes WINDOW w AS (PARTITION BY series_id ORDER BY n)
)
SELECT series_id, arg_min(seq, n) AS first_seq, min(ts) AS started_at, max(ts) AS last_failed_at,
       arg_max_null(next_ts, n) AS recovered_at, count(*) AS polls,
       count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS down_seconds
FROM marked WHERE outcome <> 'ok' GROUP BY series_id, run
