-- How each series' delivered split files fit together, and what its train file lacks.
WITH files AS (
    SELECT *, {required_names} AS required
    FROM {dataset_file_summary} JOIN (SELECT file_id, header FROM {file_headers}) USING (file_id)
)
SELECT series.series_id, merged.n_rows AS merged_rows,
       train.n_rows AS train_rows, val.n_rows AS val_rows, test.n_rows AS test_rows,
       (val.first_date - train.last_date - 1)::INT AS train_val_gap_days,
       (test.first_date - val.last_date - 1)::INT AS val_test_gap_days,
       train.n_rows + val.n_rows + test.n_rows = merged.n_rows AS rows_match,
       [name FOR name IN train.required IF NOT list_contains(train.header, name)] AS missing_columns
FROM (SELECT DISTINCT series_id FROM files) AS series
LEFT JOIN files AS merged ON merged.series_id = series.series_id AND merged.file_role = 'merged'
LEFT JOIN files AS train ON train.series_id = series.series_id AND train.file_role = 'train'
LEFT JOIN files AS val ON val.series_id = series.series_id AND val.file_role = 'val'
LEFT JOIN files AS test ON test.series_id = series.series_id AND test.file_role = 'test'
