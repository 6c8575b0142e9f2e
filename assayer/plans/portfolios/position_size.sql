SELECT account_id, seq, signal,
       CASE WHEN signal IN ('BUY', 'SELL') AND isfinite(price) AND isfinite(atr) AND atr > 0
                 AND isfinite(cash) AND isfinite(units) AND isfinite(risk)
            THEN cash * risk / atr END AS wanted
FROM (SELECT DISTINCT * FROM order_requests)
