-- uses: portfolio_lines
WITH checked AS (
    SELECT l.account_id, l.line_no, l.timestamp,
           l.c1usd - p.c1usd AS cash_change, l.kau_grams - p.kau_grams AS units_change,
           unnest(['wrong_value', 'negative_balance', 'silent_change', 'unfair_trade']) AS finding,
           unnest([abs(l.portfolio_value - (l.c1usd + l.kau_grams * l.kau_price)) > 1e-2,
                   l.c1usd < 0 OR l.kau_grams < 0,
                   l.signal IS NULL AND (abs(cash_change) > 1e-9 OR abs(units_change) > 1e-9),
                   l.signal IS NOT NULL AND abs(cash_change + l.kau_price * units_change) > 1e-2
                  ]) AS is_found
    FROM portfolio_lines l LEFT JOIN portfolio_lines p
      ON p.account_id = l.account_id AND p.line_no = l.line_no - 1 AND l.atr > 0
)
SELECT account_id, line_no, finding, timestamp FROM checked WHERE is_found
