-- Daily solar and wind output of the standard site, and the gap to demand.
SELECT series_id, obs_date, solar_potential_mw, wind_potential_mw, renewable_potential_mw,
       peak_demand_mw, demand_gap_mw
FROM {day_potentials}
