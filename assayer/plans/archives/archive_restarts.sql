-- uses: portfolio_lines
WITH marked AS (
    SELECT *, row_number() OVER w = 1
              OR (atr = 0 AND lag(atr) OVER w > 0 AND lag(kau_price) OVER w <> kau_price) AS opens
    FROM portfolio_lines WINDOW w AS (PARTITION BY account_id ORDER BY line_no)
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY account_id ORDER BY line_no))::INT AS run_no
    FROM marked
)
SELECT account_id, run_no, min(line_no) AS first_line, max(line_no) AS last_line,
       arg_min(timestamp, line_no) AS started_at, arg_max(timestamp, line_no) AS ended_at,
       count(*) AS line_count, count(signal) AS trades,
       arg_min(portfolio_value, line_no) AS first_value,
       arg_max(portfolio_value, line_no) AS last_value
FROM numbered GROUP BY ALL
