-- uses: openings, signals(index_ticks)
SELECT account_id, seq, ts AS timestamp, cash AS c1usd, units AS kau_grams, price AS kau_price,
       NULL::VARCHAR AS signal, cash + units * price AS portfolio_value, atr, is_fallback
FROM signals_of_index_ticks JOIN openings USING (series_id)
