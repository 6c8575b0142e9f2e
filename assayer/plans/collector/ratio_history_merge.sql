-- uses: ratio_lines, ratio_snapshot
WITH offers AS (
    SELECT * REPLACE (timezone('UTC', timestamp) AS timestamp),
           'archive' AS origin, 1 AS trust, line_no AS place
    FROM ratio_lines
    UNION ALL BY NAME
    SELECT *, 'poll' AS origin, if(outcome = 'ok', 2, 0) AS trust, seq AS place FROM ratio_snapshot
)
SELECT series_id, timestamp, kvt_usd, kau_usd, kag_usd, c1usd_usd, kvt_kau_ratio, kvt_kag_ratio,
       origin
FROM offers
QUALIFY row_number() OVER (PARTITION BY series_id, timestamp ORDER BY trust DESC, place DESC) = 1
