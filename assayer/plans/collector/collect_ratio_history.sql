-- uses: ratio_snapshot
SELECT * FROM ratio_snapshot
