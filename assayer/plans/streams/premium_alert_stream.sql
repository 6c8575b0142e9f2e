-- uses: quotes, good_index_ticks
WITH token AS (
    SELECT series_id, date_trunc('minute', ts) AS minute_start, arg_max(kau, n) AS kau_usd
    FROM quotes WHERE kau > 0 GROUP BY 1, 2
), metal AS (
    SELECT series_id, date_trunc('minute', ts) AS minute_start, arg_max(price, n) AS index_price
    FROM good_index_ticks WHERE price > 0 GROUP BY 1, 2
)
SELECT *, kau_usd / index_price AS premium_factor, if(premium_factor > 1, 'rich', 'cheap') AS stance
FROM token JOIN metal USING (series_id, minute_start)
WHERE premium_factor NOT BETWEEN 0.995e0 AND 1.005e0
