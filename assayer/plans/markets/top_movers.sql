-- uses: positive_ticks
WITH days AS (
    SELECT asset, ts::DATE AS day, series_id, count(*) AS tick_count,
           min(price) AS low, max(price) AS high
    FROM positive_ticks JOIN feeds USING (series_id) GROUP BY ALL HAVING tick_count >= 15
)
SELECT asset, day,
       (row_number() OVER (PARTITION BY asset, day ORDER BY high / low DESC, series_id))::INT
           AS place,
       series_id, tick_count, low, high, high / low AS range_factor
FROM days QUALIFY place <= 10
