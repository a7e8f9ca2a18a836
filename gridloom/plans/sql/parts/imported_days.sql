-- The merged files as a daily table: the last accepted line of each date.
SELECT series_id, obs_date, NULL::BIGINT AS area_id,
       * EXCLUDE (file_id, line_no, series_id, file_role, obs_date)
FROM {ingest_daily_files}
WHERE file_role = 'merged'
QUALIFY line_no = max(line_no) OVER (PARTITION BY series_id, obs_date)
