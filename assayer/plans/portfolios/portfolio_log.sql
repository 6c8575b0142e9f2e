-- uses: log(finite_ticks)
SELECT * EXCLUDE (n, notional) FROM log_of_finite_ticks
