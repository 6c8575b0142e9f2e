-- Each listed feed's last price above 0 in every minute.
-- uses: positive_ticks
SELECT asset, date_trunc('minute', ts) AS minute_start, series_id, arg_max(price, n) AS vote
FROM positive_ticks JOIN feeds USING (series_id) GROUP BY ALL
