-- Each logged model's weekly error against the load messages in force.
WITH pairs AS (
    SELECT model_name, obs_date, peak_demand_mw AS actual, actual - predicted AS miss
    FROM {latest_forecasts} AS forecast
    JOIN {latest_load} AS day ON day.series_id = forecast.series_id AND obs_date = target_date
)
SELECT model_name, obs_date + (7 - isodow(obs_date))::INT AS week_end, count(*) AS n_pairs,
       avg(miss) AS bias_mw, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN bool_and(actual <> 0) THEN 100 * avg(abs(miss / actual)) END AS mape
FROM pairs
WHERE miss IS NOT NULL
GROUP BY model_name, week_end
