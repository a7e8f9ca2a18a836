-- Each area's yearly figures, with NaN as null and CO2 per head.
SELECT *, owid_co2 * 1e6 / nullif(population, 0) AS owid_co2_per_capita
FROM (SELECT area_id, report_year,
             if(isnan(COLUMNS('owid|population')), NULL, COLUMNS('owid|population'))
      FROM annual_indicators)
