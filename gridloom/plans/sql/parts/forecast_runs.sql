-- One row per forecast run and target day.
SELECT DISTINCT run_id, series_id, model_name, issued_at, target_date,
       if(isnan(predicted_peak_demand_mw), NULL, predicted_peak_demand_mw) AS predicted
FROM forecast_log
