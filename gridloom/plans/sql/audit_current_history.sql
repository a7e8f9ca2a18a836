-- The quality report of the refreshed and of the imported daily table.
WITH both_tables AS (
    SELECT 'refreshed' AS table_origin, * EXCLUDE (area_id) FROM {refreshed_days}
    UNION ALL
    SELECT 'imported' AS table_origin, * EXCLUDE (area_id) FROM {imported_days}
), spans AS (
    SELECT table_origin, series_id, min(obs_date) AS first_date, max(obs_date) AS last_date,
           count(*) AS n_rows, max(obs_date) - min(obs_date) + 1 AS expected_days
    FROM both_tables
    GROUP BY ALL
)
SELECT table_origin, series_id, column_name, first_date, last_date, n_rows, expected_days,
       100 * n_rows / expected_days AS coverage_pct, expected_days - n_rows AS missing_days,
       count(*) - count(reading) AS null_count,
       100 * (count(*) - count(reading)) / count(*) AS null_pct,
       avg(reading) AS mean_value, stddev_samp(reading) AS std_value,
       min(reading) AS min_value, max(reading) AS max_value
FROM both_tables UNPIVOT INCLUDE NULLS (reading FOR column_name IN (
    COLUMNS(* EXCLUDE (table_origin, series_id, obs_date))))
JOIN spans USING (table_origin, series_id)
GROUP BY ALL
