-- uses: log(index_ticks)
SELECT * EXCLUDE (holding_value, n, notional) FROM log_of_index_ticks
