-- Each account's fills on the input's signals, after a step 0 that holds its opening balances.
-- uses: openings, signals($input)
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT series_id, n, seq, ts, signal, price, atr,
           row_number() OVER (PARTITION BY series_id ORDER BY n) AS step
    FROM signals_of_$input WHERE signal IS NOT NULL
), fold AS (
    SELECT account_id, series_id, risk, 0::BIGINT AS step, 0::BIGINT AS n, NULL::BIGINT AS seq,
           NULL::TIMESTAMP AS ts, NULL::VARCHAR AS signal, NULL::DOUBLE AS price,
           0::DOUBLE AS qty, 0::DOUBLE AS notional, cash, units
    FROM openings
    UNION ALL
    SELECT account_id, series_id, risk, step, n, seq, ts, signal, price, traded, paid,
           if(signal = 'BUY', cash - paid, cash + paid),
           if(signal = 'BUY', units + traded, units - traded)
    FROM (
        SELECT f.account_id, f.risk, f.cash, f.units, s.*,
               f.cash * f.risk / s.atr AS wanted,
               s.signal = 'BUY' AND wanted * s.price > f.cash AS all_in,
               CASE WHEN all_in THEN if(s.price = 0, 0, f.cash / s.price)
                    WHEN s.signal = 'SELL' THEN least(wanted, f.units) ELSE wanted END AS traded,
               if(all_in AND s.price <> 0, f.cash, traded * s.price) AS paid
        FROM fold f JOIN numbered s ON s.series_id = f.series_id AND s.step = f.step + 1
    )
)
SELECT * FROM fold
