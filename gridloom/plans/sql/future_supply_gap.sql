-- The demand of each run that renewables would leave open in normal weather, by year.
WITH normals AS {climatology}, weather AS (
    SELECT run.series_id, run_id, target_date, predicted AS peak_demand_mw,
           solar_irradiance_kwh_m2_mean AS solar_irradiance_kwh_m2,
           wind_speed_10m_ms_mean AS wind_speed_10m_ms
    FROM {forecast_runs} AS run
    JOIN normals ON normals.series_id = run.series_id AND doy = dayofyear(target_date)
)
SELECT series_id, run_id, year(target_date)::INT AS target_year, count(*) AS n_days,
       avg(demand_gap_mw) AS mean_gap_mw, max(demand_gap_mw) AS max_gap_mw,
       count(*) FILTER (demand_gap_mw <= 0) AS surplus_days,
       count(*) FILTER (demand_gap_mw > 13550) AS short_days
FROM {weather_potentials}
WHERE demand_gap_mw IS NOT NULL
GROUP BY ALL
