-- The enclosing statement's table "weather" with solar and wind output and the gap to demand.
SELECT *, wind_speed_10m_ms * pow(8, 0.14) AS hub_speed,
       CASE WHEN solar_irradiance_kwh_m2 IS NOT NULL
            THEN 4800 * least(greatest(solar_irradiance_kwh_m2 / 5.5, 0), 1.3)
            END AS solar_potential_mw,
       CASE WHEN hub_speed >= 3 AND hub_speed < 12 THEN 10000 * pow((hub_speed - 3) / 9, 3)
            WHEN hub_speed BETWEEN 12 AND 25 THEN 10000 ELSE 0 END AS wind_potential_mw,
       solar_potential_mw + wind_potential_mw AS renewable_potential_mw,
       peak_demand_mw - renewable_potential_mw AS demand_gap_mw
FROM weather
