-- The daily table with each feed's message in force in place of that feed's measures.
SELECT series_id, obs_date, area_id,
       if(w.obs_date IS NULL, d.temperature_2m_c, w.temperature_2m_c) AS temperature_2m_c,
       if(w.obs_date IS NULL, d.humidity_2m_pct, w.humidity_2m_pct) AS humidity_2m_pct,
       if(w.obs_date IS NULL, d.precipitation_mm, w.precipitation_mm) AS precipitation_mm,
       if(w.obs_date IS NULL, d.wind_speed_10m_ms, w.wind_speed_10m_ms) AS wind_speed_10m_ms,
       if(w.obs_date IS NULL, d.solar_irradiance_kwh_m2, w.solar_irradiance_kwh_m2)
           AS solar_irradiance_kwh_m2,
       if(l.obs_date IS NULL, d.demand_mwh, l.demand_mwh) AS demand_mwh,
       if(l.obs_date IS NULL, d.generation_mwh, l.generation_mwh) AS generation_mwh,
       if(l.obs_date IS NULL, d.peak_demand_mw, l.peak_demand_mw) AS peak_demand_mw,
       if(l.obs_date IS NULL, d.coal_share, l.coal_share) AS coal_share,
       if(l.obs_date IS NULL, d.gas_share, l.gas_share) AS gas_share,
       if(l.obs_date IS NULL, d.hydro_share, l.hydro_share) AS hydro_share,
       if(l.obs_date IS NULL, d.nuclear_share, l.nuclear_share) AS nuclear_share,
       if(l.obs_date IS NULL, d.solar_share, l.solar_share) AS solar_share,
       if(l.obs_date IS NULL, d.wind_share, l.wind_share) AS wind_share,
       owid_co2, owid_coal_co2, owid_oil_co2, owid_gas_co2, population, owid_co2_per_capita
FROM {days} AS d
FULL JOIN {latest_weather} AS w USING (series_id, obs_date)
FULL JOIN {latest_load} AS l USING (series_id, obs_date)
