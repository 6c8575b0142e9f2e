-- One unrounded ratio per poll and pair whose assets are both quoted above 0.
-- uses: quotes
SELECT series_id, 'kvt_kau' AS pair, seq, ts, n, kvt / kau AS ratio
FROM quotes WHERE kvt > 0 AND kau > 0
UNION ALL
SELECT series_id, 'kvt_kag', seq, ts, n, kvt / kag FROM quotes WHERE kvt > 0 AND kag > 0
