-- The z-scores of the 30 rows before each day, labelled with the demand seven rows after it.
SELECT series_id, obs_date, lead(obs_date, 7) OVER history AS target_date,
       lead(split_name, 7) OVER history AS split_name,
       list([peak_demand_z, temperature_z, humidity_z, wind_speed_z, solar_irr_z, precip_z])
           OVER (history ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS window_values,
       lead(peak_demand_mw, 7) OVER history AS label_mw,
       lead(peak_demand_z, 7) OVER history AS label_z
FROM {standardize_features} JOIN {days} USING (series_id, obs_date)
WINDOW history AS (PARTITION BY series_id ORDER BY obs_date)
QUALIFY len(window_values) = 30 AND target_date IS NOT NULL
