-- Mean and sample deviation of the weather per series and day of year.
SELECT series_id, dayofyear(obs_date)::INT AS doy, count(*) AS n_days,
       avg(temperature_2m_c) AS temperature_2m_c_mean,
       stddev_samp(temperature_2m_c) AS temperature_2m_c_std,
       avg(humidity_2m_pct) AS humidity_2m_pct_mean,
       stddev_samp(humidity_2m_pct) AS humidity_2m_pct_std,
       avg(precipitation_mm) AS precipitation_mm_mean,
       stddev_samp(precipitation_mm) AS precipitation_mm_std,
       avg(wind_speed_10m_ms) AS wind_speed_10m_ms_mean,
       stddev_samp(wind_speed_10m_ms) AS wind_speed_10m_ms_std,
       avg(solar_irradiance_kwh_m2) AS solar_irradiance_kwh_m2_mean,
       stddev_samp(solar_irradiance_kwh_m2) AS solar_irradiance_kwh_m2_std
FROM {days}
GROUP BY ALL
