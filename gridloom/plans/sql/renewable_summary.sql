-- Statistics of each series' potentials and demand gap.
SELECT series_id, column_name, count(mw) AS n_values, avg(mw) AS mean_value,
       stddev_samp(mw) AS std_value, min(mw) AS min_value, max(mw) AS max_value
FROM {renewable_potential} UNPIVOT INCLUDE NULLS (mw FOR column_name IN (
    solar_potential_mw, wind_potential_mw, renewable_potential_mw, demand_gap_mw))
GROUP BY ALL
