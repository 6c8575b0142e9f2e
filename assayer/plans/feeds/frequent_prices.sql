SELECT asset, price, (sum(count(*)) OVER (PARTITION BY asset))::BIGINT AS asset_ticks,
       count(*) AS est_ticks
FROM ticks JOIN feeds USING (series_id) WHERE isfinite(price)
GROUP BY asset, price QUALIFY est_ticks * 500 >= asset_ticks
