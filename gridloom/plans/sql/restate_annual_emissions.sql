-- Yearly tonnes before and after the load feed, for the series and years it touches.
WITH stored AS (SELECT series_id, obs_date, tonnes FROM {day_tonnes}),
     sent AS (SELECT series_id, obs_date, tonnes FROM {message_tonnes}),
     fates AS (
    SELECT *, 'kept' AS fate FROM stored ANTI JOIN sent USING (series_id, obs_date)
    UNION ALL SELECT *, 'outdated' FROM stored SEMI JOIN sent USING (series_id, obs_date)
    UNION ALL SELECT *, 'replacing' FROM sent SEMI JOIN stored USING (series_id, obs_date)
    UNION ALL SELECT *, 'added' FROM sent ANTI JOIN stored USING (series_id, obs_date)
)
SELECT series_id, year(obs_date)::INT AS obs_year,
       count(*) FILTER (fate = 'replacing') AS replaced_days,
       count(*) FILTER (fate = 'added') AS added_days,
       coalesce(sum(tonnes) FILTER (fate IN ('kept', 'outdated')), 0) AS before_tonnes,
       coalesce(sum(tonnes) FILTER (fate <> 'outdated'), 0) AS after_tonnes
FROM fates
GROUP BY series_id, obs_year
HAVING replaced_days + added_days > 0
