-- The finite ticks, with each day as a stretch of its own.
-- uses: finite_ticks
SELECT *, ts::DATE AS stretch FROM finite_ticks
