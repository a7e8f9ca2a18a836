-- The enclosing statement's table "weather" with the optimal mix for its peak demand.
WITH extras AS (
    SELECT *,
           coalesce(peak_demand_mw BETWEEN 3500 AND 13550 + renewable_potential_mw, false)
               AS feasible,
           peak_demand_mw - 3500 AS spare,
           least(spare, 1200) AS hydro,
           least(spare - hydro, solar_potential_mw) AS solar,
           least(spare - hydro - solar, wind_potential_mw) AS wind,
           least(spare - hydro - solar - wind, 50) AS nuclear,
           least(spare - hydro - solar - wind - nuclear, 1800) AS gas,
           spare - hydro - solar - wind - nuclear - gas AS coal
    FROM {weather_potentials}
)
SELECT *, if(feasible, 2000 + coal, NULL) AS coal_mw, if(feasible, 200 + gas, NULL) AS gas_mw,
       if(feasible, 300 + hydro, NULL) AS hydro_mw,
       if(feasible, 1000 + nuclear, NULL) AS nuclear_mw,
       if(feasible, solar, NULL) AS solar_mw, if(feasible, wind, NULL) AS wind_mw
FROM extras
