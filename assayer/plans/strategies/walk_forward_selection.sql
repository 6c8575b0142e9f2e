-- uses: backtests(single_days)
WITH leaders AS (
    SELECT * FROM backtests_of_single_days
    QUALIFY final_value >= max(final_value) OVER (PARTITION BY series_id, stretch) - 1e-4
), choices AS (
    SELECT series_id, lead(stretch) OVER (PARTITION BY series_id ORDER BY stretch) AS day,
           stretch AS trained_on, min(setting_id) AS setting_id,
           arg_min(final_value, setting_id) AS train_value
    FROM leaders GROUP BY series_id, stretch
)
SELECT c.*, final_value AS test_value, 5000 + 50 * last_price AS hold_value
FROM choices c JOIN backtests_of_single_days b
  ON b.series_id = c.series_id AND b.stretch = c.day AND b.setting_id = c.setting_id
