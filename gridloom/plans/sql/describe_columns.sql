-- Counts and statistics per series and measure, each day counted once.
SELECT series_id, column_name, count(*) AS n_rows, count(reading) AS n_values,
       avg(reading) AS mean_value, stddev_samp(reading) AS std_value,
       min(reading) AS min_value, max(reading) AS max_value,
       n_rows - n_values AS null_count, 100 * null_count / n_rows AS null_pct
FROM {days} UNPIVOT INCLUDE NULLS (reading FOR column_name IN (
    COLUMNS(* EXCLUDE (series_id, obs_date, area_id))))
GROUP BY series_id, column_name
