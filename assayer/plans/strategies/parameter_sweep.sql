-- uses: backtests(whole_histories)
SELECT setting_id, series_id, buys, sells, cash, units, final_value
FROM backtests_of_whole_histories
