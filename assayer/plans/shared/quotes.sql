-- One row per distinct quote poll, with the quoted prices and with their defaults.
-- uses: quote_entries
SELECT series_id, seq, ts, outcome,
       max(price) FILTER (asset = 'kvt') AS kvt,
       max(price) FILTER (asset = 'kau') AS kau,
       max(price) FILTER (asset = 'kag') AS kag,
       max(price) FILTER (asset = 'c1usd') AS c1usd,
       coalesce(kvt, 0) AS kvt_usd, coalesce(kau, 0) AS kau_usd,
       coalesce(kag, 0) AS kag_usd, coalesce(c1usd, 1) AS c1usd_usd,
       row_number() OVER (PARTITION BY series_id ORDER BY ts, seq) AS n
FROM quote_entries GROUP BY series_id, seq, ts, outcome
