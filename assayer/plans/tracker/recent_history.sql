-- uses: finite_ticks
SELECT series_id, seq, ts, price, (max(n) OVER (PARTITION BY series_id) - n)::INT AS age
FROM finite_ticks QUALIFY age < 100
