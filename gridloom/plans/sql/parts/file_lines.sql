-- Every non-empty line after a header, with its date, its numbers and whether it is accepted.
WITH numbered AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM {file_headers}
), cut AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split(line, ',')] AS fields,
           fields[list_position(header, 'date')] AS date_text
    FROM numbered
    WHERE line_no > 1 AND line <> ''
)
SELECT file_id, line_no, series_id, file_role, received_at, header,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d{2}-\d{2}') AND date_text >= '0001'
            THEN try_cast(date_text AS DATE) END AS obs_date,
       [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
              AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
        FOR field IN fields] AS numbers,
       obs_date IS NOT NULL AND len(fields) <= len(header) AS accepted
FROM cut
