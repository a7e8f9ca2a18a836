-- The baseline mix for each recent day: minimum outputs in turn, and the rest from coal.
WITH known AS (
    SELECT series_id, obs_date, greatest(peak_demand_mw, 0) AS demand,
           least(demand, 300) AS hydro_mw,
           least(demand - hydro_mw, 1000) AS nuclear_mw,
           least(greatest(demand - 3300, 0), 200) AS gas_mw,
           demand - hydro_mw - nuclear_mw - gas_mw AS coal_mw,
           0e0 AS solar_mw, 0e0 AS wind_mw
    FROM {days}
    WHERE peak_demand_mw IS NOT NULL
)
SELECT series_id, obs_date, peak_demand_mw, coal_mw, gas_mw, hydro_mw, nuclear_mw, solar_mw, wind_mw
FROM {recent_days} LEFT JOIN known USING (series_id, obs_date)
