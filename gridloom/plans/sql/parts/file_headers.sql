-- Each delivered daily file with its lines and the trimmed names in its header.
WITH cut AS (
    SELECT file_id, series_id, file_role, received_at,
           string_split_regex(nullif(csv_text, ''), '\r?\n') AS lines,
           [trim(name, ' ') FOR name IN string_split(lines[1], ',')] AS written
    FROM dataset_files
)
SELECT * EXCLUDE (written),
       CASE WHEN written[1] = '' AND NOT list_contains(written, 'date') THEN ['date'] || written[2:]
            ELSE coalesce(written, []) END AS header
FROM cut
