-- Each account's opening balances and risk, with defaults.
SELECT account_id, series_id,
       if(isfinite(opening_cash), opening_cash, 5000) AS cash,
       if(isfinite(opening_units), opening_units, 50) AS units,
       if(isfinite(risk), risk, 5e-3) AS risk
FROM accounts
