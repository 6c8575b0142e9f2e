-- The distinct valid lines of the ratio archive.
WITH typed AS (
    SELECT series_id, line_no,
           try_cast(regexp_extract(line ->> 'timestamp',
               '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)\+00:00$', 1) AS TIMESTAMP)
               AS timestamp,
           try_cast((line -> 'kvt_usd')::VARCHAR AS DOUBLE) AS kvt_usd,
           try_cast((line -> 'kau_usd')::VARCHAR AS DOUBLE) AS kau_usd,
           try_cast((line -> 'kag_usd')::VARCHAR AS DOUBLE) AS kag_usd,
           try_cast((line -> 'c1usd_usd')::VARCHAR AS DOUBLE) AS c1usd_usd,
           try_cast((line -> 'kvt_kau_ratio')::VARCHAR AS DOUBLE) AS kvt_kau_ratio,
           try_cast((line -> 'kvt_kag_ratio')::VARCHAR AS DOUBLE) AS kvt_kag_ratio
    FROM (SELECT DISTINCT series_id, line_no, try_cast(raw_line AS JSON) AS line FROM ratio_archive)
)
SELECT * FROM typed WHERE timestamp IS NOT NULL AND isfinite(COLUMNS('_usd|_ratio'))
