-- uses: book_levels
WITH newest AS (
    SELECT asset, time_bucket(INTERVAL 5 MINUTES, ts) AS slot_start, series_id,
           arg_max(seq, (ts, seq)) AS seq
    FROM book_snapshots JOIN feeds USING (series_id) GROUP BY ALL
), offers AS (
    SELECT asset, slot_start, series_id, side, price, sum(qty) AS qty
    FROM newest JOIN book_levels USING (series_id, seq) GROUP BY ALL
), bids AS (
    SELECT * FROM offers WHERE side = 'bid'
    QUALIFY row_number() OVER (PARTITION BY asset, slot_start ORDER BY price DESC, series_id) = 1
)
SELECT asset, slot_start, a.series_id AS buy_series, b.series_id AS sell_series,
       a.price AS ask, b.price AS bid, least(a.qty, b.qty) AS qty,
       least(a.qty, b.qty) * (b.price - a.price) AS profit
FROM bids b JOIN offers a USING (asset, slot_start)
WHERE a.side = 'ask' AND a.series_id <> b.series_id AND b.price > a.price
QUALIFY row_number() OVER (PARTITION BY asset, slot_start ORDER BY a.price, a.series_id) = 1
