-- Each series' mean daily coverage of demand, and its fully covered days.
SELECT series_id,
       CASE WHEN bool_and(peak_demand_mw <> 0) FILTER (demand_gap_mw IS NOT NULL)
            THEN 100 * avg(renewable_potential_mw / peak_demand_mw) END AS mean_coverage_pct,
       count(*) FILTER (renewable_potential_mw >= peak_demand_mw) AS surplus_days
FROM {renewable_potential}
GROUP BY series_id
