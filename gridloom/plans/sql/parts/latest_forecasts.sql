-- Each model's newest forecast for each series and day, even if null.
SELECT *
FROM {forecast_runs}
QUALIFY row_number() OVER (
    PARTITION BY series_id, model_name, target_date ORDER BY issued_at DESC, run_id DESC) = 1
