-- uses: later_gains
WITH trailed AS (
    SELECT *, max(gain) OVER (PARTITION BY series_id, seq ORDER BY ahead) AS best,
           best >= 1.5 - 1e-6 AS has_moved
    FROM later_gains
), exits AS (
    SELECT * FROM trailed WHERE gain <= if(has_moved, best - 1, -1) + 1e-6
    QUALIFY ahead = min(ahead) OVER (PARTITION BY series_id, seq)
)
SELECT series_id, seq, signal, price AS entry_price, atr,
       CASE WHEN has_moved THEN 'trail' WHEN NOT has_moved THEN 'stop' ELSE 'open' END AS outcome,
       later_seq AS exit_seq, later_price AS exit_price
FROM signals_of_finite_ticks LEFT JOIN exits USING (series_id, seq) WHERE signal IS NOT NULL
