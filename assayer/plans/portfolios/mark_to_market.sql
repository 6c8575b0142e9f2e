-- uses: portfolio_log
SELECT account_id, seq, timestamp, kau_price, holding_value, portfolio_value FROM portfolio_log
