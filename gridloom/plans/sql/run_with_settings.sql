-- Each series' mean potential, emissions and dispatch savings under the default settings.
SELECT *
FROM (SELECT series_id, avg(renewable_potential_mw) AS mean_renewable_mw
      FROM {day_potentials} GROUP BY ALL)
JOIN (SELECT series_id, sum(tonnes) AS history_tonnes FROM {day_tonnes} GROUP BY ALL) USING (series_id)
JOIN {dispatch_savings} USING (series_id)
