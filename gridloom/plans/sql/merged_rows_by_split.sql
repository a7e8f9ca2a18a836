-- Lines of the merged files, once for every split file that has their date.
WITH lines AS {ingest_daily_files}
SELECT file_id, line_no, series_id, obs_date, peak_demand_mw, split_name
FROM lines
JOIN (SELECT DISTINCT series_id, obs_date, file_role AS split_name FROM lines)
     USING (series_id, obs_date)
WHERE file_role = 'merged' AND split_name IN ('train', 'val', 'test')
