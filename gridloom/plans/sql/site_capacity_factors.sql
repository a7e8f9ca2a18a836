-- Yearly solar and wind yield with each series' registered plants.
WITH settings AS (
    SELECT series_id,
           if(isnan(COLUMNS('installed|height|shear')), NULL, COLUMNS('installed|height|shear'))
    FROM series_registry
), sited AS (
    SELECT series_id, obs_date, solar_irradiance_kwh_m2 AS irradiance, wind_speed_10m_ms AS low,
           coalesce(solar_installed_mw, 6000) AS solar_mw,
           coalesce(wind_installed_mw, 10000) AS wind_mw,
           low * pow(coalesce(hub_height_m, 80) / 10, coalesce(shear_alpha, 0.14)) AS high
    FROM {days} LEFT JOIN settings USING (series_id)
)
SELECT series_id, year(obs_date)::INT AS obs_year, count(*) AS n_days,
       avg(0.8 * least(greatest(irradiance / 5.5, 0), 1.3))
           FILTER (irradiance IS NOT NULL) AS solar_factor,
       avg(CASE WHEN high >= 3 AND high < 12 THEN pow((high - 3) / 9, 3)
                WHEN high BETWEEN 12 AND 25 THEN 1 ELSE 0 END) AS wind_factor,
       avg(CASE WHEN low >= 3 AND low < 12 THEN pow((low - 3) / 9, 3)
                WHEN low BETWEEN 12 AND 25 THEN 1 ELSE 0 END) AS wind_factor_10m,
       solar_factor * solar_mw AS mean_solar_mw, wind_factor * wind_mw AS mean_wind_mw
FROM sited
GROUP BY series_id, obs_year, solar_mw, wind_mw
