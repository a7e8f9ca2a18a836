-- Deliveries, distinct messages and their faults per feed and series.
WITH deliveries AS (
    SELECT 'weather' AS feed_name, series_id, message_id, obs_date, received_at,
           temperature_2m_c + humidity_2m_pct + precipitation_mm + wind_speed_10m_ms
           + solar_irradiance_kwh_m2 IS NULL AS is_incomplete
    FROM {weather_messages}
    UNION ALL
    SELECT 'load', series_id, message_id, obs_date, received_at,
           demand_mwh + generation_mwh + peak_demand_mw + coal_share + gas_share + hydro_share
           + nuclear_share + solar_share + wind_share IS NULL
    FROM {load_messages}
)
SELECT feed_name, series_id, count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages,
       count(DISTINCT message_id) FILTER (obs_date IS NULL) AS n_undated,
       count(DISTINCT message_id) FILTER (received_at::DATE - obs_date > 3) AS n_late,
       count(DISTINCT message_id) FILTER (is_incomplete) AS n_incomplete,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       last_date - first_date + 1 - count(DISTINCT obs_date) AS missing_days
FROM deliveries
GROUP BY feed_name, series_id
