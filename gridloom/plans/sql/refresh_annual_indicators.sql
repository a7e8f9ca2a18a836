-- Every day with the newest edition of its area's yearly figures.
SELECT series_id, obs_date, day.area_id, report_year IS NOT NULL AS has_annual,
       owid_co2, owid_coal_co2, owid_oil_co2, owid_gas_co2, population,
       round(owid_co2_per_capita, 3) AS owid_co2_per_capita
FROM (SELECT DISTINCT series_id, obs_date, area_id FROM grid_daily) AS day
LEFT JOIN {annual_figures} AS annual
       ON annual.area_id = day.area_id AND report_year = year(obs_date)
