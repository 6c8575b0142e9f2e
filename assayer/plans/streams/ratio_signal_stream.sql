-- uses: sides(on_time_ratios)
SELECT * EXCLUDE (n, previous) FROM sides_of_on_time_ratios WHERE signal <> previous
