-- Missing values before and after imputation, per area and column.
WITH unfilled AS (
    SELECT area_id, column_name, count(*) - count(reading) AS missing_before
    FROM {full_calendar} UNPIVOT INCLUDE NULLS (reading FOR column_name IN (
        COLUMNS(* EXCLUDE (series_id, obs_date, area_id, is_added))))
    GROUP BY ALL
), filled AS (
    SELECT area_id, column_name, count(*) AS n_rows, count(*) - count(reading) AS missing_after,
           avg(reading) AS mean_value, stddev_samp(reading) AS std_value,
           min(reading) AS min_value, max(reading) AS max_value
    FROM {impute_daily} UNPIVOT INCLUDE NULLS (reading FOR column_name IN (
        COLUMNS(* EXCLUDE (series_id, obs_date, area_id, is_added))))
    GROUP BY ALL
)
SELECT area_id, column_name,
       CASE WHEN column_name = 'precipitation_mm' THEN 'fill_zero'
            WHEN column_name LIKE 'owid%' OR column_name = 'population' THEN 'forward_fill'
            ELSE 'interpolate' END AS strategy,
       n_rows, missing_before, missing_after,
       100 * missing_before / n_rows AS before_pct, 100 * missing_after / n_rows AS after_pct,
       mean_value, std_value, min_value, max_value
FROM unfilled JOIN filled USING (area_id, column_name)
WHERE column_name NOT LIKE '%share'
