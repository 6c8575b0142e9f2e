-- The finite ticks that a stream keeps.
-- uses: finite_ticks
SELECT * FROM finite_ticks WHERE NOT is_late
