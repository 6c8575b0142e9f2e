-- uses: portfolio_log
SELECT * EXCLUDE (holding_value) FROM portfolio_log
