-- uses: later_gains
WITH exits AS (
    SELECT * FROM later_gains WHERE gain <= -1 + 1e-6 OR gain >= 3 - 1e-6
    QUALIFY ahead = min(ahead) OVER (PARTITION BY series_id, seq)
)
SELECT series_id, seq, signal, price AS entry_price, atr,
       CASE WHEN gain < 0 THEN 'stop' WHEN gain > 0 THEN 'target' ELSE 'open' END AS outcome,
       later_seq AS exit_seq, later_price AS exit_price, ahead AS ticks_held
FROM signals_of_finite_ticks LEFT JOIN exits USING (series_id, seq) WHERE signal IS NOT NULL
