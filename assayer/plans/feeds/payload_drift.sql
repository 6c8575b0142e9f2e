WITH documents AS (
    SELECT DISTINCT series_id, seq, ts, try_cast(body AS JSON) AS document
    FROM quote_polls WHERE status = 200 AND json_type(document) = 'OBJECT'
), outers AS (
    SELECT series_id, seq, ts, unnest(json_keys(document)) AS outer_key,
           unnest(json_extract(document, '$.*')) AS value
    FROM documents
), fields AS (
    SELECT *, NULL AS inner_key FROM outers
    UNION ALL
    SELECT series_id, seq, ts, outer_key, unnest(json_extract(value, '$.*')),
           unnest(json_keys(value))
    FROM outers WHERE json_type(value) = 'OBJECT'
)
SELECT coalesce(provider, 'unknown') AS provider, outer_key, inner_key,
       CASE json_type(value) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_type,
       count(*) AS polls, count(DISTINCT series_id) AS feed_count,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM fields LEFT JOIN feeds USING (series_id) GROUP BY 1, 2, 3, 4
