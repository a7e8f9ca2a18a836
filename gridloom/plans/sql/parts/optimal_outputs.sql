-- One row per feasible recent day and source, with its optimal output and its catalog entry.
SELECT series_id, obs_date, output_mw, sources.*
FROM {optimize_generation_mix} UNPIVOT (output_mw FOR name IN (
    coal_mw, gas_mw, hydro_mw, nuclear_mw, solar_mw, wind_mw))
JOIN {source_catalog} AS sources ON name = energy_source || '_mw'
