-- The delivered leaderboards with the forecast log's scores put on them.
WITH earlier AS (
    SELECT series_id, model_name, rmse, mae, mape, r2
    FROM {read_leaderboards}
    WHERE model_name IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY series_id, model_name)
), fresh AS (
    SELECT series_id, model_name,
           round_even(round(COLUMNS('^(rmse|mae|mape|r2)$') * 1000, 6), 0) / 1000
    FROM {forecast_metrics}
)
SELECT series_id, model_name, change_type, rmse, mae, mape, r2
FROM (
    SELECT *, 'kept' AS change_type FROM earlier ANTI JOIN fresh USING (series_id, model_name)
    UNION ALL SELECT *, 'replaced' FROM fresh SEMI JOIN earlier USING (series_id, model_name)
    UNION ALL SELECT *, 'added' FROM fresh ANTI JOIN earlier USING (series_id, model_name)
)
