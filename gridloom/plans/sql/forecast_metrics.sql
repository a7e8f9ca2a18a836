-- The accuracy of each series and model in the forecast log.
WITH pairs AS (
    SELECT day.series_id, model_name, peak_demand_mw AS actual, actual - predicted AS miss
    FROM {latest_forecasts} AS forecast
    JOIN {days} AS day ON day.series_id = forecast.series_id AND obs_date = target_date
)
SELECT series_id, model_name, count(*) AS n_pairs,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
       CASE WHEN bool_and(actual <> 0) THEN 100 * avg(abs(miss / actual)) END AS mape,
       CASE WHEN count(DISTINCT actual) > 1 THEN 1 - avg(miss * miss) / var_pop(actual) END AS r2
FROM pairs
WHERE miss IS NOT NULL
GROUP BY series_id, model_name
