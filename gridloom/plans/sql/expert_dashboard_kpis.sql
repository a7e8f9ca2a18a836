-- The analysts' headline figures per series.
SELECT series_id, best_model, best_mape, latest_date, latest_demand_mw, latest_renewable_mw,
       latest_intensity_g_per_kwh, mean_coverage_pct
FROM {latest_kpis}
JOIN {renewable_coverage} USING (series_id)
LEFT JOIN {best_model} USING (series_id)
