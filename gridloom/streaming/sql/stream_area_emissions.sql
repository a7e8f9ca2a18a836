-- Each area's daily CO2 and intensity from the load messages in force.
SELECT *, 1000 * emissions_tonnes / nullif(generation_mwh, 0) AS intensity_g_per_kwh
FROM (SELECT coalesce(area_id, -1) AS area_id, obs_date, count(*) AS n_series,
             count(tonnes) AS n_complete, coalesce(sum(tonnes), 0) AS emissions_tonnes,
             coalesce(sum(generation_mwh) FILTER (tonnes IS NOT NULL), 0) AS generation_mwh
      FROM {message_tonnes} LEFT JOIN series_registry USING (series_id)
      GROUP BY ALL)
