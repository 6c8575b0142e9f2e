-- Every usable setting run over every stretch of the input.
-- uses: $input
WITH usable AS (
    SELECT list(s) AS settings FROM strategy_settings s
    WHERE atr_period BETWEEN 1 AND 99 AND lookback BETWEEN 1 AND 99
      AND isfinite(rsi_long) AND isfinite(rsi_short) AND isfinite(risk)
), changed AS (
    SELECT *, price - lag(price) OVER w AS change, row_number() OVER w AS known
    FROM $input WINDOW w AS (PARTITION BY series_id, stretch ORDER BY n)
), measured AS (
    SELECT *,
           list_reduce(list(abs(change)) OVER (w ROWS atr_period - 1 PRECEDING),
                       lambda a, b: a + b) AS moved,
           sum(greatest(change, 0)) OVER (w ROWS atr_period - 1 PRECEDING) AS risen,
           max(price) OVER (w ROWS BETWEEN lookback PRECEDING AND 1 PRECEDING) AS high,
           min(price) OVER (w ROWS BETWEEN lookback PRECEDING AND 1 PRECEDING) AS low
    FROM (SELECT *, unnest((SELECT settings FROM usable), recursive := true) FROM changed)
    WINDOW w AS (PARTITION BY setting_id, series_id, stretch ORDER BY n)
), signalled AS (
    SELECT *,
           CASE WHEN known <= greatest(atr_period, lookback) THEN 0
                WHEN price > high AND 100 * risen / moved > rsi_long + 1e-6 THEN 1
                WHEN price < low AND 100 * risen / moved < rsi_short - 1e-6 THEN -1
                ELSE 0 END AS side
    FROM measured
), folded AS (
    -- A balance b is [cash, units]; an order o is [side, price, atr].
    SELECT setting_id, series_id, stretch, arg_max(price, n) AS last_price,
           count(*) FILTER (side = 1) AS buys, count(*) FILTER (side = -1) AS sells,
           list_reduce(
               list_prepend([5e3, 5e1],
                            list([side, price, moved / atr_period] ORDER BY n) FILTER (side <> 0)),
               lambda b, o: CASE
                   WHEN o[1] < 0 THEN [b[1] + least(b[1] * risk / o[3], b[2]) * o[2],
                                       b[2] - least(b[1] * risk / o[3], b[2])]
                   WHEN b[1] * risk / o[3] * o[2] <= b[1]
                       THEN [b[1] - b[1] * risk / o[3] * o[2], b[2] + b[1] * risk / o[3]]
                   WHEN o[2] = 0 THEN b
                   ELSE [0, b[2] + b[1] / o[2]] END) AS closing
    FROM signalled GROUP BY setting_id, risk, series_id, stretch
)
SELECT * EXCLUDE (closing), closing[1] AS cash, closing[2] AS units,
       cash + units * last_price AS final_value
FROM folded
