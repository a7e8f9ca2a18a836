-- For each feasible day of the enclosing statement's table "weather", what each source can add.
SELECT series_id, obs_date, spare, sources.*,
       CASE energy_source WHEN 'solar' THEN solar_potential_mw WHEN 'wind' THEN wind_potential_mw
            ELSE max_mw - min_mw END AS room
FROM (SELECT *, unnest(['coal', 'gas', 'hydro', 'nuclear', 'solar', 'wind']) AS name
      FROM {weather_dispatch}
      WHERE feasible)
JOIN {source_catalog} AS sources ON energy_source = name
