-- uses: ledger(finite_ticks)
SELECT account_id, seq, ts, signal, qty, price, notional, cash, units
FROM ledger_of_finite_ticks WHERE step > 0
