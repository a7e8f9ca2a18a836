-- The gap-free, imputed daily table from both feeds and the yearly figures.
WITH reported AS (
    SELECT *, nullif(list_sum(
        [coal_share, gas_share, hydro_share, nuclear_share, solar_share, wind_share]), 0) AS total
    FROM {latest_weather} FULL JOIN {latest_load} USING (series_id, obs_date)
), spine AS (
    SELECT series_id,
           unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM reported
    GROUP BY series_id
), calendar AS (
    SELECT series_id, obs_date, registry.area_id,
           temperature_2m_c, humidity_2m_pct, precipitation_mm, wind_speed_10m_ms,
           solar_irradiance_kwh_m2, demand_mwh, generation_mwh, peak_demand_mw,
           COLUMNS('_share$') / total,
           annual.* EXCLUDE (area_id, report_year)
    FROM spine
    LEFT JOIN reported USING (series_id, obs_date)
    LEFT JOIN series_registry AS registry USING (series_id)
    LEFT JOIN {annual_figures} AS annual
           ON annual.area_id = registry.area_id AND report_year = year(obs_date)
)
SELECT * FROM {filled_calendar}
