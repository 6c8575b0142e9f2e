-- uses: log(on_time_ticks)
SELECT * EXCLUDE (holding_value, n, notional) FROM log_of_on_time_ticks
