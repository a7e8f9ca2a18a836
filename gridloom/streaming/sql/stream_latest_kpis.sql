-- Each series' figures on the latest day that both feeds have reported.
WITH weather AS (SELECT * FROM {latest_weather} JOIN {message_tonnes} USING (series_id, obs_date))
SELECT series_id, obs_date AS latest_date, peak_demand_mw, renewable_potential_mw,
       100 * renewable_potential_mw / nullif(peak_demand_mw, 0) AS coverage_pct,
       1000 * tonnes / nullif(generation_mwh, 0) AS intensity_g_per_kwh
FROM {weather_potentials}
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY series_id)
