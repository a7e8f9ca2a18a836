-- Span, days and lowest, highest and mean demand of each run, per year and overall.
SELECT series_id, run_id, coalesce(target_year::VARCHAR, 'all') AS period_name,
       min(target_date) AS first_date, max(target_date) AS last_date, count(*) AS n_days,
       min(predicted) AS min_mw, max(predicted) AS max_mw, avg(predicted) AS mean_mw
FROM (SELECT *, year(target_date) AS target_year FROM {forecast_runs})
GROUP BY GROUPING SETS ((series_id, run_id, target_year), (series_id, run_id))
