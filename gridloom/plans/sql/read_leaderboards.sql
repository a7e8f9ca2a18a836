-- The lines of each series' delivered leaderboard, with bad numbers as null.
WITH chosen AS (
    SELECT series_id, folder, string_split_regex(csv_text, '\r?\n') AS lines
    FROM leaderboard_files
    WHERE folder IN ('reports', 'root')
    QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY folder = 'reports' DESC) = 1
), numbered AS (
    SELECT series_id, folder, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM chosen
), cut AS (
    SELECT *,
           [CASE WHEN regexp_full_match(field, '"([^"]|"")*"')
                 THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields,
           [trim(field, ' ') FOR field IN fields] AS trimmed
    FROM numbered
), typed AS (
    SELECT *, first(trimmed) OVER (PARTITION BY series_id ORDER BY line_no) AS header,
           [CASE WHEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END
            FOR field IN trimmed] AS numbers
    FROM cut
)
SELECT series_id, line_no, folder, nullif(fields[1], '') AS model_name,
       numbers[list_position(header, 'RMSE')] AS rmse, numbers[list_position(header, 'MAE')] AS mae,
       numbers[list_position(header, 'MAPE')] AS mape, numbers[list_position(header, 'R2')] AS r2
FROM typed
WHERE line_no > 1 AND line <> ''
