-- The days on which all 25 inputs of the hybrid model and its target are known.
SELECT *
FROM (SELECT series_id, obs_date, split_name, sin365, cos365, sin182, cos182, sin7, cos7, trend,
             lag1, lag2, lag3, lag7, lag14, lag30, roll7_mean, roll7_std, roll30_mean,
             dayofweek, is_weekend, temperature, humidity, wind_speed, solar_irr, precip,
             temp_anomaly, heat_spike, target, target_date
      FROM {all_features})
WHERE COLUMNS(*) IS NOT NULL
