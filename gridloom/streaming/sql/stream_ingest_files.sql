-- Per series and day, the last accepted line of the last file received.
SELECT series_id, obs_date, file_id, line_no,
       lines.* EXCLUDE (series_id, obs_date, file_id, line_no, file_role)
FROM {ingest_daily_files} AS lines
JOIN (SELECT file_id, received_at FROM dataset_files) USING (file_id)
QUALIFY row_number() OVER (
    PARTITION BY series_id, obs_date ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
