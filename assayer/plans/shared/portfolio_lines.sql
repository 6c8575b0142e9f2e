-- The distinct valid lines of the portfolio archive, with their series and UTC time.
WITH typed AS (
    SELECT account_id, line_no,
           try_cast(regexp_extract(line ->> 'timestamp',
               '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$') AS TIMESTAMP)
               AS timestamp,
           try_cast((line -> 'c1usd')::VARCHAR AS DOUBLE) AS c1usd,
           try_cast((line -> 'kau_grams')::VARCHAR AS DOUBLE) AS kau_grams,
           try_cast((line -> 'kau_price')::VARCHAR AS DOUBLE) AS kau_price,
           line ->> 'signal' AS signal,
           try_cast((line -> 'portfolio_value')::VARCHAR AS DOUBLE) AS portfolio_value,
           try_cast((line -> 'atr')::VARCHAR AS DOUBLE) AS atr
    FROM (SELECT DISTINCT account_id, line_no, try_cast(raw_line AS JSON) AS line
          FROM portfolio_archive)
), valid AS (
    SELECT * FROM typed
    WHERE timestamp IS NOT NULL AND isfinite(COLUMNS('c1usd|kau_|_value|atr'))
      AND coalesce(signal IN ('BUY', 'SELL'), true)
)
SELECT valid.*, timestamp - to_minutes(coalesce(utc_offset_minutes, 0)) AS utc_ts, series_id
FROM valid LEFT JOIN accounts USING (account_id) LEFT JOIN feeds USING (series_id)
