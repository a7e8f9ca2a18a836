-- Demand, renewable potential, carbon intensity and coverage on each series' last day.
SELECT series_id, obs_date AS latest_date, peak_demand_mw AS latest_demand_mw,
       renewable_potential_mw AS latest_renewable_mw,
       emissions_intensity_g_per_kwh AS latest_intensity_g_per_kwh,
       100 * renewable_potential_mw / nullif(peak_demand_mw, 0) AS latest_coverage_pct
FROM {renewable_potential} JOIN {carbon_emissions} USING (series_id, obs_date)
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY series_id)
