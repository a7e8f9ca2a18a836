-- Whether each series' splits add up to the whole, and the days between them.
WITH parts AS {split_summary}
SELECT whole.series_id, whole.n_rows AS all_rows,
       coalesce(train.n_rows, 0) AS train_rows, coalesce(val.n_rows, 0) AS val_rows,
       coalesce(test.n_rows, 0) AS test_rows,
       (val.first_date - train.last_date - 1)::INT AS train_val_gap_days,
       (test.first_date - val.last_date - 1)::INT AS val_test_gap_days,
       train_rows + val_rows + test_rows = all_rows AS rows_match
FROM parts AS whole
LEFT JOIN parts AS train ON train.series_id = whole.series_id AND train.split_name = 'train'
LEFT JOIN parts AS val ON val.series_id = whole.series_id AND val.split_name = 'val'
LEFT JOIN parts AS test ON test.series_id = whole.series_id AND test.split_name = 'test'
WHERE whole.split_name = 'all'
