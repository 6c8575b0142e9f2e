-- uses: sides(pair_ratios)
SELECT * EXCLUDE (n, previous) FROM sides_of_pair_ratios WHERE signal <> previous
