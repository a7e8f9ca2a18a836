-- Emissions by area and year, by area, by year and overall.
WITH levels AS (
    SELECT area_id, report_year, count(DISTINCT series_id) AS n_series, count(*) AS n_days,
           sum(tonnes) AS emissions_tonnes, sum(generation_mwh) AS generation_mwh
    FROM (SELECT *, year(obs_date) AS report_year FROM {day_tonnes} WHERE tonnes IS NOT NULL)
    GROUP BY CUBE (area_id, report_year)
    HAVING n_days > 0
)
SELECT coalesce(area_id::VARCHAR, 'all') AS area_label,
       coalesce(report_year::VARCHAR, 'all') AS period_name,
       n_series, n_days, emissions_tonnes, generation_mwh,
       1000 * emissions_tonnes / nullif(generation_mwh, 0) AS intensity_g_per_kwh,
       emissions_tonnes / nullif(population, 0) AS tonnes_per_person
FROM levels LEFT JOIN {annual_figures} USING (area_id, report_year)
