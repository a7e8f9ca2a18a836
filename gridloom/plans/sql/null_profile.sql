-- The measures in which a series has missing values.
SELECT series_id, column_name, null_count, null_pct FROM {describe_columns} WHERE null_count > 0
