-- The enclosing statement's table "calendar" with each column filled by its strategy.
WITH cells AS (
    SELECT series_id, obs_date, name, reading,
           CASE WHEN reading IS NOT NULL THEN obs_date END AS known_on
    FROM calendar UNPIVOT INCLUDE NULLS (reading FOR name IN (
        temperature_2m_c, humidity_2m_pct, wind_speed_10m_ms, solar_irradiance_kwh_m2,
        demand_mwh, generation_mwh, peak_demand_mw))
), neighbours AS (
    SELECT *,
           last_value(reading IGNORE NULLS) OVER earlier AS y0, max(known_on) OVER earlier AS d0,
           last_value(reading IGNORE NULLS) OVER later AS y1, min(known_on) OVER later AS d1
    FROM cells
    WINDOW earlier AS (PARTITION BY series_id, name ORDER BY obs_date),
           later AS (PARTITION BY series_id, name ORDER BY obs_date DESC)
), lines AS (
    SELECT series_id, obs_date,
           map_from_entries(list(
               (name, coalesce(reading, y0 + (y1 - y0) * (obs_date - d0) / (d1 - d0))))) AS filled
    FROM neighbours
    GROUP BY ALL
)
SELECT calendar.* REPLACE (
    filled['temperature_2m_c'] AS temperature_2m_c,
    filled['humidity_2m_pct'] AS humidity_2m_pct,
    coalesce(precipitation_mm, 0) AS precipitation_mm,
    filled['wind_speed_10m_ms'] AS wind_speed_10m_ms,
    filled['solar_irradiance_kwh_m2'] AS solar_irradiance_kwh_m2,
    filled['demand_mwh'] AS demand_mwh,
    filled['generation_mwh'] AS generation_mwh,
    filled['peak_demand_mw'] AS peak_demand_mw,
    last_value(owid_co2 IGNORE NULLS) OVER history AS owid_co2,
    last_value(owid_coal_co2 IGNORE NULLS) OVER history AS owid_coal_co2,
    last_value(owid_oil_co2 IGNORE NULLS) OVER history AS owid_oil_co2,
    last_value(owid_gas_co2 IGNORE NULLS) OVER history AS owid_gas_co2,
    last_value(population IGNORE NULLS) OVER history AS population,
    last_value(owid_co2_per_capita IGNORE NULLS) OVER history AS owid_co2_per_capita)
FROM calendar JOIN lines USING (series_id, obs_date)
WINDOW history AS (PARTITION BY series_id ORDER BY obs_date)
