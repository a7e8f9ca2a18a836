-- The days on which all 22 inputs of the boosted model and its target are known.
SELECT *
FROM (SELECT series_id, obs_date, split_name, lag1, lag2, lag3, lag7, lag14, lag30,
             roll7_mean, roll7_std, roll30_mean, dayofweek, month, dayofyear, is_weekend,
             sin365, cos365, temperature, humidity, wind_speed, solar_irr, precip,
             temp_lag1, temp_anomaly, target, target_date
      FROM {all_features})
WHERE COLUMNS(*) IS NOT NULL
