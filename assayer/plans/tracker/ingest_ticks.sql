-- uses: finite_ticks
SELECT series_id, t.ts::DATE AS day, sum(copies)::BIGINT AS received,
       sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (t.price IS NULL) AS null_prices,
       count(*) FILTER (NOT isfinite(t.price)) AS non_finite,
       count(f.price) AS accepted,
       count(*) FILTER (f.price <= 0) AS non_positive,
       count(*) FILTER (is_late) AS late
FROM (SELECT *, count(*) AS copies FROM ticks GROUP BY ALL) t
LEFT JOIN finite_ticks f USING (series_id, seq)
GROUP BY ALL
