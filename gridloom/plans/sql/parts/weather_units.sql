-- Each day of the enclosing statement's table "weather" with its series' units and their caps.
SELECT *, 3 * cost_per_mwh + 16 * g_per_kwh AS merit,
       greatest(min_mw, max_mw * CASE lower(trim(energy_source, ' '))
                                 WHEN 'solar' THEN solar_potential_mw / 6000
                                 WHEN 'wind' THEN wind_potential_mw / 10000 ELSE 1 END) AS cap_mw
FROM {weather_potentials} JOIN fleet_units USING (series_id)
