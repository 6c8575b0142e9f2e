-- uses: votes
SELECT asset, minute_start, count(*) AS feed_count, consensus, min(vote) AS low, max(vote) AS high,
       count(*) FILTER (abs(vote - consensus) > 1e-2 * consensus) AS outliers
FROM (SELECT *, median(vote) OVER (PARTITION BY asset, minute_start) AS consensus FROM votes)
GROUP BY ALL
