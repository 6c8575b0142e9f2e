-- printf rounds by the exact binary value, which round() does not.
-- uses: quotes
SELECT series_id, seq, ts,
       if(kau_usd > 0, printf('%.6f', kvt_usd / kau_usd)::DOUBLE, 0) AS kvt_kau_ratio,
       if(kag_usd > 0, printf('%.6f', kvt_usd / kag_usd)::DOUBLE, 0) AS kvt_kag_ratio
FROM quotes
