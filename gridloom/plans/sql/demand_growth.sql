-- Growth from each run's first to its last year, on yearly means in whole MW.
WITH years AS (
    SELECT series_id, run_id, year(target_date)::INT AS target_year, avg(predicted) AS mean,
           CASE WHEN abs(mean - floor(mean) - 0.5) <= 1e-6 THEN 2 * round(mean / 2)
                ELSE round(mean) END AS whole_mw
    FROM {forecast_runs}
    WHERE predicted IS NOT NULL
    GROUP BY series_id, run_id, target_year
)
SELECT series_id, run_id, min(target_year) AS first_year, max(target_year) AS last_year,
       arg_min(whole_mw, target_year) AS first_mean_mw,
       arg_max(whole_mw, target_year) AS last_mean_mw,
       100 * (last_mean_mw / nullif(first_mean_mw, 0) - 1) AS growth_pct
FROM years
GROUP BY series_id, run_id
