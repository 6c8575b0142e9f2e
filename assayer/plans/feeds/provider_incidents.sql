WITH polled AS (
    SELECT provider, series_id, date_trunc('minute', ts) AS minute,
           status IS NULL OR status BETWEEN 500 AND 599 AS is_down
    FROM (SELECT DISTINCT * FROM quote_polls UNION ALL SELECT DISTINCT * FROM index_polls)
    JOIN feeds USING (series_id) WHERE provider IS NOT NULL
), bad AS (
    SELECT provider, minute,
           minute - to_minutes(row_number() OVER (PARTITION BY provider ORDER BY minute)) AS run
    FROM polled GROUP BY provider, minute
    HAVING count(DISTINCT series_id) FILTER (is_down) >= 3
       AND 2 * count(*) FILTER (is_down) > count(*)
)
SELECT provider, min(minute) AS started_at, max(minute) + INTERVAL 1 MINUTE AS ended_at,
       count(*) AS polls, count(*) FILTER (is_down) AS down_polls,
       count(DISTINCT series_id) FILTER (is_down) AS feeds_hit
FROM polled JOIN bad USING (provider, minute) GROUP BY provider, run
