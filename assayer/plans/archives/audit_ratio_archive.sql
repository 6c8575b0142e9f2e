-- uses: ratio_lines
SELECT * FROM (
    SELECT series_id, line_no, unnest(['kvt_kau', 'kvt_kag']) AS pair, kvt_usd,
           unnest([kau_usd, kag_usd]) AS divisor,
           unnest([kvt_kau_ratio, kvt_kag_ratio]) AS stored_ratio
    FROM ratio_lines
)
WHERE NOT (stored_ratio = 0 AND divisor <= 0)
  AND NOT (divisor >= 0 AND abs(stored_ratio * divisor - kvt_usd)
                            <= 1e-4 * (1 + abs(stored_ratio)) + 1e-6 * divisor)
