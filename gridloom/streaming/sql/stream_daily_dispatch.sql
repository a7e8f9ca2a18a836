-- The optimal mix of every day on which both feeds have reported.
WITH weather AS (SELECT * FROM {latest_weather} JOIN {latest_load} USING (series_id, obs_date))
SELECT series_id, obs_date, peak_demand_mw, feasible,
       coal_mw, gas_mw, hydro_mw, nuclear_mw, solar_mw, wind_mw
FROM {weather_dispatch}
