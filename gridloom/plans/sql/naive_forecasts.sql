-- Demand 7 and 365 rows earlier beside the actual of each test day.
SELECT series_id, obs_date, peak_demand_mw AS actual_mw, lag7 AS naive_mw, lag365 AS annual_naive_mw
FROM {all_features}
WHERE split_name = 'test'
