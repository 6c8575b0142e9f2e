-- uses: quote_entries
SELECT series_id, seq, asset, ts,
       CASE WHEN outcome <> 'ok' THEN 'failed' WHEN price IS NULL THEN 'absent' ELSE 'quoted' END
           AS state,
       coalesce(price, if(asset = 'c1usd', 1, 0)) AS price
FROM quote_entries
