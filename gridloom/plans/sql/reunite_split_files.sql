-- Lines of the split files, relabelled by the files' last dates, with the files their date is in.
SELECT file_id, line_no, series_id, file_role, obs_date, peak_demand_mw,
       CASE WHEN obs_date <= max(obs_date) FILTER (file_role = 'train') OVER series THEN 'train'
            WHEN obs_date <= max(obs_date) FILTER (file_role = 'val') OVER series THEN 'val'
            ELSE 'test' END AS split_name,
       bool_or(file_role = 'train') OVER same_day AS in_train,
       bool_or(file_role = 'test') OVER same_day AS in_test
FROM {ingest_daily_files}
WHERE file_role IN ('train', 'val', 'test')
WINDOW series AS (PARTITION BY series_id), same_day AS (PARTITION BY series_id, obs_date)
