-- Each area's daily demand, potential, deficit and surplus.
SELECT area_id, obs_date, count(*) AS n_series, sum(peak_demand_mw) AS demand_mw,
       sum(renewable_potential_mw) AS renewable_mw,
       sum(greatest(demand_gap_mw, 0)) AS deficit_mw,
       sum(greatest(-demand_gap_mw, 0)) AS surplus_mw,
       least(deficit_mw, surplus_mw) AS shareable_mw
FROM {day_potentials}
WHERE demand_gap_mw IS NOT NULL
GROUP BY area_id, obs_date
