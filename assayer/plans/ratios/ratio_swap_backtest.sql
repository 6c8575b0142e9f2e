-- uses: sides(pair_ratios)
WITH turns AS (
    SELECT *, lead(ratio) OVER (PARTITION BY series_id, pair ORDER BY n) AS closing
    FROM sides_of_pair_ratios WHERE signal <> coalesce(previous, '')
    QUALIFY signal = 'BUY'
)
SELECT series_id, pair, count(closing) AS trips, count(*) FILTER (closing > ratio) AS wins,
       coalesce(sum(ln(closing / ratio)), 0) AS log_growth
FROM (SELECT DISTINCT series_id, pair FROM pair_ratios) LEFT JOIN turns USING (series_id, pair)
GROUP BY series_id, pair
