-- Mean departure from each series' normal weather, and the heat load, per area and month.
WITH anomalies AS (
    SELECT *, temperature_2m_c - avg(temperature_2m_c) OVER normal AS warmer,
           precipitation_mm - avg(precipitation_mm) OVER normal AS wetter
    FROM {days}
    WINDOW normal AS (PARTITION BY series_id, dayofyear(obs_date))
)
SELECT area_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS n_days,
       avg(warmer) AS mean_temp_anomaly, avg(wetter) AS mean_precip_anomaly,
       count(*) FILTER (temperature_2m_c > 33) AS hot_days,
       coalesce(sum(temperature_2m_c - 33) FILTER (temperature_2m_c > 33), 0) AS heat_degree_days
FROM anomalies
GROUP BY ALL
