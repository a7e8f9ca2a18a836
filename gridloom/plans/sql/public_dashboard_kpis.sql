-- The public page's formatted cards, with the last year's coverage and surplus days.
SELECT series_id, latest_date,
       format('{:,} MW', round_even(latest_demand_mw, 0)::BIGINT) AS demand_text,
       format('{:,} MW', round_even(latest_renewable_mw, 0)::BIGINT) AS renewable_text,
       round_even(latest_coverage_pct, 0)::BIGINT || '%' AS coverage_text,
       round_even(latest_intensity_g_per_kwh, 0)::BIGINT || ' g CO₂/kWh' AS intensity_text,
       CASE WHEN bool_and(peak_demand_mw <> 0) FILTER (demand_gap_mw IS NOT NULL)
            THEN 100 * avg(renewable_potential_mw / peak_demand_mw) END AS year_coverage_pct,
       count(*) FILTER (renewable_potential_mw >= peak_demand_mw) AS surplus_days
FROM {latest_kpis} JOIN {renewable_potential} USING (series_id)
WHERE obs_date >= latest_date - 365
GROUP BY ALL
