-- Each account as a series of its own: the prices of its last run, then the polls since.
-- uses: handovers, index_ticks
SELECT h.account_id AS series_id, NULL AS seq, NULL AS ts, l.kau_price AS price,
       l.line_no - h.line_no AS n
FROM handovers h JOIN portfolio_lines l ON l.account_id = h.account_id AND l.line_no >= first_line
UNION ALL
SELECT account_id, seq, ts, price, n FROM handovers JOIN index_ticks USING (series_id)
WHERE ts > utc_ts
