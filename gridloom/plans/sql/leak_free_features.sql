-- Demand features by calendar day, split by the target's date, with train-only normals.
WITH cutoffs AS (
    SELECT series_id, max(obs_date) FILTER (split_name = 'train') AS train_end,
           max(obs_date) FILTER (split_name = 'val') AS val_end
    FROM {split_dataset}
    GROUP BY series_id
)
SELECT series_id, obs_date,
       CASE WHEN obs_date + 7 <= train_end THEN 'train'
            WHEN obs_date + 7 <= val_end THEN 'val' ELSE 'test' END AS split_name,
       lag(peak_demand_mw, 1) OVER history AS lag1,
       lag(peak_demand_mw, 2) OVER history AS lag2,
       lag(peak_demand_mw, 3) OVER history AS lag3,
       lag(peak_demand_mw, 7) OVER history AS lag7,
       lag(peak_demand_mw, 14) OVER history AS lag14,
       lag(peak_demand_mw, 30) OVER history AS lag30,
       CASE WHEN count(peak_demand_mw) OVER last7 = 7
            THEN avg(peak_demand_mw) OVER last7 END AS roll7_mean,
       CASE WHEN count(peak_demand_mw) OVER last7 = 7
            THEN stddev_samp(peak_demand_mw) OVER last7 END AS roll7_std,
       CASE WHEN count(peak_demand_mw) OVER last30 = 30
            THEN avg(peak_demand_mw) OVER last30 END AS roll30_mean,
       temperature_2m_c - avg(temperature_2m_c) FILTER (obs_date <= train_end)
           OVER (PARTITION BY series_id, dayofyear(obs_date)) AS temp_anomaly,
       lead(peak_demand_mw, 7) OVER history AS target,
       obs_date + 7 AS target_date
FROM {full_calendar} JOIN cutoffs USING (series_id)
WINDOW history AS (PARTITION BY series_id ORDER BY obs_date),
       last7 AS (history ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       last30 AS (history ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY NOT is_added
