-- Rows, columns, null cells and date span per series and split, and over all splits.
SELECT series_id, coalesce(split_name, 'all') AS split_name, count(DISTINCT obs_date) AS n_rows,
       (count(DISTINCT name) + 1)::INT AS n_columns, count(*) - count(reading) AS null_cells,
       min(obs_date) AS first_date, max(obs_date) AS last_date
FROM {split_dataset} UNPIVOT INCLUDE NULLS (reading FOR name IN (
    COLUMNS(* EXCLUDE (series_id, obs_date, area_id, split_name))))
GROUP BY GROUPING SETS ((series_id, split_name), (series_id))
