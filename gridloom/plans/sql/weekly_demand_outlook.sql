-- Weekly mean demand per series: actuals since 2024, then the newest forecasts.
WITH history AS {days}, points AS (
    SELECT series_id, 'actual' AS curve, obs_date AS day, peak_demand_mw AS mw
    FROM history
    WHERE obs_date >= DATE '2024-01-01'
    UNION ALL
    SELECT series_id, 'forecast', target_date, predicted
    FROM {forecast_runs}
    LEFT JOIN (SELECT series_id, max(obs_date) AS last_date FROM history GROUP BY ALL)
         USING (series_id)
    WHERE last_date IS NULL OR target_date > last_date
    QUALIFY row_number() OVER (
        PARTITION BY series_id, target_date ORDER BY issued_at DESC, run_id DESC) = 1
), labelled AS (
    SELECT *, day + (7 - isodow(day))::INT AS week_end FROM points
), weeks AS (
    SELECT series_id, curve,
           unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM labelled
    GROUP BY series_id, curve
)
SELECT series_id, curve, week_end, count(mw) AS n_values, avg(mw) AS mean_mw
FROM weeks LEFT JOIN labelled USING (series_id, curve, week_end)
GROUP BY ALL
