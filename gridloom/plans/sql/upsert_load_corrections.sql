-- The daily table after the load feed's new days and corrections.
WITH stored AS {days}, sent AS (SELECT * EXCLUDE (message_id) FROM {latest_load}), stored_load AS (
    SELECT series_id, obs_date, demand_mwh, generation_mwh, peak_demand_mw, COLUMNS('_share$')
    FROM stored
), current_load AS (
    SELECT *, true AS differs FROM (FROM sent EXCEPT FROM stored_load)
    UNION ALL SELECT *, false FROM (FROM sent INTERSECT FROM stored_load)
    UNION ALL SELECT *, false FROM stored_load ANTI JOIN sent USING (series_id, obs_date)
)
SELECT series_id, obs_date, coalesce(stored.area_id, series_registry.area_id) AS area_id,
       CASE WHEN stored.area_id IS NULL THEN 'inserted'
            WHEN differs THEN 'updated' ELSE 'unchanged' END AS change_type,
       temperature_2m_c, humidity_2m_pct, precipitation_mm, wind_speed_10m_ms,
       solar_irradiance_kwh_m2, current_load.* EXCLUDE (series_id, obs_date, differs),
       owid_co2, owid_coal_co2, owid_oil_co2, owid_gas_co2, population, owid_co2_per_capita
FROM current_load
LEFT JOIN stored USING (series_id, obs_date)
LEFT JOIN series_registry USING (series_id)
