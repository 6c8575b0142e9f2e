-- uses: consensus_price
WITH changes AS (
    SELECT now.asset, now.minute_start, ln(now.consensus / earlier.consensus) AS change
    FROM consensus_price now JOIN consensus_price earlier
      ON earlier.asset = now.asset AND earlier.minute_start = now.minute_start - INTERVAL 1 MINUTE
)
SELECT a.minute_start::DATE AS day, a.asset AS asset_a, b.asset AS asset_b, count(*) AS samples,
       CASE WHEN samples >= 3 AND count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1
            THEN corr(a.change, b.change) END AS correlation
FROM changes a JOIN changes b ON a.minute_start = b.minute_start AND a.asset < b.asset
GROUP BY 1, 2, 3
