-- The load message in force for each series and day, and the number of versions of that day.
SELECT series_id, obs_date, message_id, n_versions,
       latest.* EXCLUDE (series_id, obs_date, message_id)
FROM {latest_load} AS latest
JOIN (SELECT series_id, obs_date, count(DISTINCT message_id) AS n_versions
      FROM load_feed
      GROUP BY ALL) USING (series_id, obs_date)
