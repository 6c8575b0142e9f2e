-- The index polls as ticks, numbered in time order.
-- uses: decode_index_price
SELECT series_id, seq, ts, price, is_fallback,
       row_number() OVER (PARTITION BY series_id ORDER BY ts, seq) AS n
FROM decode_index_price
