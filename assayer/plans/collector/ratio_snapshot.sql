-- uses: cross_ratios
SELECT series_id, seq, timezone('UTC', p.ts) AS timestamp,
       printf('%.4f', kvt_usd)::DOUBLE AS kvt_usd, printf('%.4f', kau_usd)::DOUBLE AS kau_usd,
       printf('%.4f', kag_usd)::DOUBLE AS kag_usd, printf('%.4f', c1usd_usd)::DOUBLE AS c1usd_usd,
       kvt_kau_ratio, kvt_kag_ratio, outcome
FROM quote_polls p JOIN quotes USING (series_id, seq) JOIN cross_ratios USING (series_id, seq)
