-- Every calendar day of each series; an added day has only the area of the day before.
WITH known AS {days}, spine AS (
    SELECT series_id,
           unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM known
    GROUP BY series_id
)
SELECT series_id, obs_date,
       last_value(area_id IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY obs_date) AS area_id,
       known.area_id IS NULL AS is_added,
       known.* EXCLUDE (series_id, obs_date, area_id)
FROM spine LEFT JOIN known USING (series_id, obs_date)
