WITH rates AS (
    SELECT *, json_extract(try_cast(body AS JSON), '$.bpi.USD.rate_float') AS rate,
           CASE WHEN json_type(rate) = 'BOOLEAN' THEN (rate::VARCHAR = 'true')::INT::DOUBLE
                ELSE try_cast(json_extract_string(rate, '$') AS DOUBLE) END AS number,
           CASE WHEN status IS NULL THEN 'transport' WHEN status <> 200 THEN 'status'
                WHEN number IS NULL OR NOT isfinite(number) THEN 'body' END AS cause
    FROM (SELECT DISTINCT * FROM index_polls)
)
SELECT series_id, seq, ts, if(cause IS NULL, number, NULL) AS ounce_rate,
       coalesce(ounce_rate / 31.1035e0, 155.14e0) AS price, 1e0 AS cash_price,
       cause IS NOT NULL AS is_fallback, cause
FROM rates
