-- Cost, CO2 and marginal unit when all units of an area serve its summed demand.
WITH weather AS (
    SELECT *, sum(peak_demand_mw) OVER (PARTITION BY area_id, obs_date) AS demand_mw
    FROM {days} SEMI JOIN fleet_units USING (series_id)
    WHERE peak_demand_mw IS NOT NULL AND solar_irradiance_kwh_m2 IS NOT NULL
), outputs AS (
    SELECT *, demand_mw BETWEEN sum(min_mw) OVER pool AND sum(cap_mw) OVER pool AS feasible,
           least(min_mw + greatest(demand_mw - sum(min_mw) OVER pool
                                   - coalesce(sum(cap_mw - min_mw) OVER cheaper, 0), 0),
                 cap_mw) AS mw
    FROM {weather_units}
    WINDOW pool AS (PARTITION BY area_id, obs_date),
           cheaper AS (pool ORDER BY merit, unit_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT area_id, obs_date, count(*) AS n_units, demand_mw, feasible,
       24 * sum(mw * cost_per_mwh) FILTER (feasible) AS total_cost,
       24 * sum(mw * g_per_kwh) FILTER (feasible) / 1000 AS total_tonnes,
       arg_max(unit_id, (merit, unit_id)) FILTER (feasible AND mw - min_mw > 0.001)
           AS marginal_unit_id
FROM outputs
GROUP BY area_id, obs_date, demand_mw, feasible
