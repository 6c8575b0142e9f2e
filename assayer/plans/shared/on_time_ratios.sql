-- The ratios that a stream keeps.
-- uses: pair_ratios
SELECT * FROM pair_ratios QUALIFY ts = max(ts) OVER (PARTITION BY series_id, pair ORDER BY seq)
