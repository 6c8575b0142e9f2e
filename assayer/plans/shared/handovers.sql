-- Each listed account's last valid log line, with the first line of its last run.
-- uses: archive_restarts
SELECT l.*, first_line
FROM portfolio_lines l
JOIN archive_restarts r ON r.account_id = l.account_id AND last_line = line_no
WHERE series_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY l.account_id ORDER BY line_no DESC) = 1
