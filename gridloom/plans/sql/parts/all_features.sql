-- Every model input and the target for every day, nulls included.
SELECT series_id, obs_date, area_id, split_name, peak_demand_mw,
       row_number() OVER history - 1 AS trend,
       lag(peak_demand_mw, 1) OVER history AS lag1,
       lag(peak_demand_mw, 2) OVER history AS lag2,
       lag(peak_demand_mw, 3) OVER history AS lag3,
       lag(peak_demand_mw, 7) OVER history AS lag7,
       lag(peak_demand_mw, 14) OVER history AS lag14,
       lag(peak_demand_mw, 30) OVER history AS lag30,
       lag(peak_demand_mw, 365) OVER history AS lag365,
       CASE WHEN count(peak_demand_mw) OVER last7 = 7
            THEN avg(peak_demand_mw) OVER last7 END AS roll7_mean,
       CASE WHEN count(peak_demand_mw) OVER last7 = 7
            THEN stddev_samp(peak_demand_mw) OVER last7 END AS roll7_std,
       CASE WHEN count(peak_demand_mw) OVER last30 = 30
            THEN avg(peak_demand_mw) OVER last30 END AS roll30_mean,
       (isodow(obs_date) - 1)::INT AS dayofweek,
       month(obs_date)::INT AS month,
       dayofyear(obs_date)::INT AS dayofyear,
       (isodow(obs_date) >= 6)::INT AS is_weekend,
       sin(2 * pi() * dayofyear / 365.25) AS sin365, cos(2 * pi() * dayofyear / 365.25) AS cos365,
       sin(4 * pi() * dayofyear / 365.25) AS sin182, cos(4 * pi() * dayofyear / 365.25) AS cos182,
       sin(2 * pi() * dayofweek / 7) AS sin7, cos(2 * pi() * dayofweek / 7) AS cos7,
       temperature_2m_c AS temperature, humidity_2m_pct AS humidity,
       wind_speed_10m_ms AS wind_speed, solar_irradiance_kwh_m2 AS solar_irr,
       precipitation_mm AS precip,
       lag(temperature_2m_c) OVER history AS temp_lag1,
       temperature_2m_c - avg(temperature_2m_c) OVER same_day_of_year AS temp_anomaly,
       CASE WHEN temperature_2m_c < 33 THEN 0 ELSE temperature_2m_c - 33 END AS heat_spike,
       lead(peak_demand_mw, 7) OVER history AS target,
       lead(obs_date, 7) OVER history AS target_date
FROM {split_dataset}
WINDOW history AS (PARTITION BY series_id ORDER BY obs_date),
       last7 AS (history ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       last30 AS (history ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
       same_day_of_year AS (PARTITION BY series_id, dayofyear(obs_date))
