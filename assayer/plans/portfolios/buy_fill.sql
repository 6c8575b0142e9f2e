-- uses: order_fills
SELECT f.* FROM order_fills f JOIN position_size USING (account_id, seq) WHERE signal = 'BUY'
