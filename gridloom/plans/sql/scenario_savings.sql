-- What both scenarios would have saved in the latest year of series with two years or more.
SELECT series_id, obs_year, n_days, current_emissions_mt,
       current_emissions_mt - scenario_plus10pp_mt AS saved_plus10pp_mt,
       current_emissions_mt - scenario_plus20pp_mt AS saved_plus20pp_mt
FROM {annual_emissions}
WINDOW series AS (PARTITION BY series_id)
QUALIFY obs_year = max(obs_year) OVER series AND count(*) OVER series >= 2
