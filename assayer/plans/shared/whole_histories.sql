-- The finite ticks, with each series as a single stretch.
-- uses: finite_ticks
SELECT *, 0 AS stretch FROM finite_ticks
