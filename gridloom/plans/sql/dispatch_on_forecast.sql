-- The optimal mix for each day's newest forecast, and the shortfall against the actual.
WITH weather AS (
    SELECT day.series_id, obs_date, run_id, solar_irradiance_kwh_m2, wind_speed_10m_ms,
           day.peak_demand_mw AS actual, predicted AS peak_demand_mw
    FROM {forecast_runs} AS run
    JOIN {days} AS day ON day.series_id = run.series_id AND obs_date = target_date
    WHERE predicted IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day.series_id, obs_date ORDER BY issued_at DESC, run_id DESC) = 1
)
SELECT series_id, obs_date, run_id, peak_demand_mw AS forecast_mw, feasible,
       coal_mw, gas_mw, hydro_mw, nuclear_mw, solar_mw, wind_mw,
       if(feasible AND actual IS NOT NULL, greatest(actual - forecast_mw, 0), NULL) AS shortfall_mw
FROM {weather_dispatch}
