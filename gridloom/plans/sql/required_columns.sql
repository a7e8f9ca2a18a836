-- Whether each delivered file's header has each required column.
SELECT file_id, series_id, file_role, column_name, list_contains(header, column_name) AS present
FROM (SELECT *, unnest({required_names}) AS column_name FROM {file_headers})
