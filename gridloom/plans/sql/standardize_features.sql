-- Demand and weather as z-scores on the scale of each series' train rows.
WITH scores AS (
    SELECT series_id, obs_date, split_name, name,
           (reading - avg(reading) FILTER (split_name = 'train') OVER input)
           / CASE WHEN min(reading) FILTER (split_name = 'train') OVER input
                     = max(reading) FILTER (split_name = 'train') OVER input THEN 1
                  ELSE stddev_pop(reading) FILTER (split_name = 'train') OVER input END AS z
    FROM {split_dataset} UNPIVOT INCLUDE NULLS (reading FOR name IN (
        peak_demand_mw, temperature_2m_c, humidity_2m_pct, wind_speed_10m_ms,
        solar_irradiance_kwh_m2, precipitation_mm))
    WINDOW input AS (PARTITION BY series_id, name)
)
SELECT series_id, obs_date, split_name,
       max(z) FILTER (name = 'peak_demand_mw') AS peak_demand_z,
       max(z) FILTER (name = 'temperature_2m_c') AS temperature_z,
       max(z) FILTER (name = 'humidity_2m_pct') AS humidity_z,
       max(z) FILTER (name = 'wind_speed_10m_ms') AS wind_speed_z,
       max(z) FILTER (name = 'solar_irradiance_kwh_m2') AS solar_irr_z,
       max(z) FILTER (name = 'precipitation_mm') AS precip_z
FROM scores
GROUP BY ALL
