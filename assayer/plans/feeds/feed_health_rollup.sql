-- uses: quotes
SELECT ['day', 'provider', NULL, 'total'][grouping(provider, day) + 1] AS level, provider, day,
       count(*) AS polls, count(*) FILTER (outcome = 'ok') AS ok,
       count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
       count(*) FILTER (outcome = 'http_error') AS http_error,
       count(*) FILTER (outcome = 'unexpected') AS unexpected,
       count(DISTINCT series_id) AS feed_count, ok / nullif(polls, 0) AS ok_share
FROM (SELECT series_id, outcome, coalesce(provider, 'unknown') AS provider, ts::DATE AS day
      FROM quotes LEFT JOIN feeds USING (series_id))
GROUP BY ROLLUP (provider, day) HAVING polls > 0
