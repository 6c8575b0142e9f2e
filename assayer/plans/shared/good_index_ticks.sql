-- The index ticks without the fallback price.
-- uses: index_ticks
SELECT * FROM index_ticks WHERE NOT is_fallback
