-- One row per distinct quote poll and asset: the poll's outcome, and the price if it is quoted.
WITH entries AS (
    SELECT series_id, seq, ts, status, try_cast(body AS JSON) AS document,
           unnest(['kvt', 'kau', 'kag', 'c1usd']) AS asset,
           unnest(['velocity-token', 'gold-token', 'silver-token', 'dollar-token']) AS entry_key
    FROM (SELECT DISTINCT * FROM quote_polls)
), examined AS (
    SELECT *,
           json_extract(document, '/' || entry_key) AS entry,
           json_extract(entry, '/usd') AS usd,
           CASE WHEN json_type(usd) = 'BOOLEAN' THEN (usd::VARCHAR = 'true')::INT::DOUBLE
                ELSE try_cast(json_extract_string(usd, '$') AS DOUBLE) END AS number,
           entry IS NULL OR (json_type(entry) = 'OBJECT'
                             AND (usd IS NULL OR coalesce(isfinite(number), false))) AS is_sound,
           json_extract(entry, '/usd_24h_change') AS change
    FROM entries
)
SELECT series_id, seq, ts, asset,
       CASE WHEN status = 429 THEN 'rate_limited'
            WHEN status BETWEEN 400 AND 599 THEN 'http_error'
            WHEN status IS NOT NULL AND json_type(document) = 'OBJECT'
                 AND bool_and(is_sound) OVER (PARTITION BY series_id, seq) THEN 'ok'
            ELSE 'unexpected' END AS outcome,
       CASE WHEN outcome = 'ok' THEN number END AS price,
       CASE WHEN isfinite(try_cast(change::VARCHAR AS DOUBLE))
            THEN try_cast(change::VARCHAR AS DOUBLE) END AS reported_pct
FROM examined
