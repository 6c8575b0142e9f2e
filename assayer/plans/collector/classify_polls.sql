-- uses: quotes
SELECT series_id, seq, ts, outcome FROM quotes
