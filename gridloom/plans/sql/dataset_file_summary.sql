-- Columns, rows, rejected lines, null cells and date span of each delivered file.
WITH counts AS (
    SELECT file_id, count(*) FILTER (accepted) AS n_rows,
           count(*) FILTER (NOT accepted) AS n_rejected,
           min(obs_date) FILTER (accepted) AS first_date,
           max(obs_date) FILTER (accepted) AS last_date
    FROM {file_lines}
    GROUP BY file_id
), holes AS (
    SELECT file_id, count(*) AS null_cells
    FROM {ingest_daily_files} UNPIVOT INCLUDE NULLS (reading FOR name IN (
        COLUMNS(* EXCLUDE (file_id, line_no, series_id, file_role, obs_date))))
    JOIN {file_headers} USING (file_id)
    WHERE reading IS NULL AND list_contains(header, name)
    GROUP BY file_id
)
SELECT file_id, series_id, file_role, len(header)::INT AS n_columns,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_rejected, 0) AS n_rejected,
       coalesce(null_cells, 0) AS null_cells, first_date, last_date
FROM {file_headers} LEFT JOIN counts USING (file_id) LEFT JOIN holes USING (file_id)
