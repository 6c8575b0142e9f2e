-- uses: portfolio_lines, ratio_lines
SELECT p.account_id, p.line_no, utc_ts, r.line_no AS ratio_line_no,
       portfolio_value AS logged_value, c1usd * c1usd_usd + kau_grams * kau_usd AS market_value
FROM portfolio_lines p LEFT JOIN ratio_lines r
  ON r.series_id = p.series_id AND kau_usd > 0 AND c1usd_usd > 0
 AND r.timestamp BETWEEN utc_ts - INTERVAL 120 SECONDS AND utc_ts + INTERVAL 120 SECONDS
WHERE p.series_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY p.account_id, p.line_no
                           ORDER BY abs(epoch_us(r.timestamp) - epoch_us(utc_ts)), r.line_no) = 1
