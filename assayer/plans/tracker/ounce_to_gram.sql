-- uses: decode_index_price
SELECT series_id, seq, ts, ounce_rate, price, cash_price FROM decode_index_price WHERE cause IS NULL
