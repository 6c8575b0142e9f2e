-- uses: log(finite_ticks)
WITH closes AS (
    SELECT *, timestamp::DATE AS day FROM log_of_finite_ticks
    QUALIFY n = max(n) OVER (PARTITION BY account_id, day)
), calendar AS (
    SELECT account_id, coalesce(asset, 'unknown') AS asset,
           unnest((SELECT list(DISTINCT ts::DATE) FROM finite_ticks)) AS day
    FROM accounts LEFT JOIN feeds USING (series_id)
)
SELECT c.day, asset, count(*) AS account_count, sum(c1usd) AS cash, sum(kau_grams) AS units,
       sum(kau_grams * kau_price) AS holding_value
FROM calendar c ASOF JOIN closes ON c.account_id = closes.account_id AND c.day >= closes.day
GROUP BY ALL
