-- The usable levels of each distinct snapshot.
SELECT series_id, seq, ts, side, level.price, level.qty
FROM (
    SELECT series_id, seq, ts, side, unnest(levels) AS level
    FROM (SELECT series_id, seq, ts, unnest(['bid', 'ask']) AS side, unnest([bids, asks]) AS levels
          FROM (SELECT DISTINCT ON (series_id, seq) * FROM book_snapshots))
)
WHERE isfinite(level.price) AND level.price > 0 AND isfinite(level.qty) AND level.qty > 0
