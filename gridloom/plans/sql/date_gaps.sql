-- Every day missing inside a series, with the run of missing days it belongs to.
WITH missing AS (
    SELECT series_id, obs_date AS missing_date,
           obs_date - (row_number() OVER (PARTITION BY series_id ORDER BY obs_date))::INT AS gap
    FROM {full_calendar}
    WHERE is_added
)
SELECT series_id, missing_date, min(missing_date) OVER run AS gap_start,
       (count(*) OVER run)::INT AS gap_days
FROM missing
WINDOW run AS (PARTITION BY series_id, gap)
