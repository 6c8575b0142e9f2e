WITH gaps AS (
    SELECT *, lag(ts) OVER (PARTITION BY series_id ORDER BY ts, seq) AS gap_start,
           epoch_us(ts) - epoch_us(gap_start) AS gap,
           if(poll_seconds > 0, poll_seconds, 60)::BIGINT * 1000000 AS pause
    FROM (SELECT DISTINCT series_id, seq, ts FROM ticks) LEFT JOIN feeds USING (series_id)
)
SELECT series_id, seq, gap_start, ts AS gap_end, gap / 1e6 AS gap_seconds,
       gap // pause - 1 AS missed_polls
FROM gaps WHERE gap > 3 * pause
