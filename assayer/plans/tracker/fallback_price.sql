-- uses: decode_index_price
SELECT series_id, seq, ts, price, is_fallback FROM decode_index_price
