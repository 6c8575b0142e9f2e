WITH sought AS (
    SELECT *, true AS is_quote FROM (SELECT DISTINCT * FROM quote_polls),
        (VALUES ('gold', '/gold-token', '/usd', 1e0, 0e0),
                ('silver', '/silver-token', '/usd', 1e0, 0e0),
                ('platinum', '/platinum-token', '/usd', 1e0, 0e0))
        AS mapping(label, entry_path, field, divisor, fallback)
    UNION ALL
    SELECT *, false FROM (SELECT DISTINCT * FROM index_polls),
        (VALUES ('index_kilo', '/bpi/USD', '/rate_float', 0.0311035e0, 155140e0),
                ('index_eur', '/bpi/EUR', '/rate_float', 31.1035e0, 140e0))
), examined AS (
    SELECT *, try_cast(body AS JSON) AS document, json_extract(document, entry_path) AS entry,
           json_extract(entry, field) AS found,
           CASE WHEN json_type(found) = 'BOOLEAN' THEN (found::VARCHAR = 'true')::INT::DOUBLE
                ELSE try_cast(json_extract_string(found, '$') AS DOUBLE) END AS number,
           entry IS NULL OR (json_type(entry) = 'OBJECT'
                             AND (found IS NULL OR coalesce(isfinite(number), false))) AS is_sound
    FROM sought
), judged AS (
    SELECT *, if(is_quote,
                 status NOT BETWEEN 400 AND 599 AND json_type(document) = 'OBJECT'
                 AND bool_and(is_sound) OVER (PARTITION BY is_quote, series_id, seq),
                 status = 200 AND isfinite(number)) AS is_ok
    FROM examined
)
SELECT label, series_id, seq, ts,
       CASE WHEN is_ok AND number IS NULL THEN 'absent' WHEN is_ok THEN 'read' ELSE 'failed' END
           AS state,
       if(state = 'read', number / divisor, fallback) AS price
FROM judged
