-- The accepted lines of all delivered daily files, typed.
SELECT file_id, line_no, series_id, file_role, obs_date,
       numbers[list_position(header, 'temperature_2m_c')] AS temperature_2m_c,
       numbers[list_position(header, 'humidity_2m_pct')] AS humidity_2m_pct,
       numbers[list_position(header, 'precipitation_mm')] AS precipitation_mm,
       numbers[list_position(header, 'wind_speed_10m_ms')] AS wind_speed_10m_ms,
       numbers[list_position(header, 'solar_irradiance_kwh_m2')] AS solar_irradiance_kwh_m2,
       numbers[list_position(header, 'demand_mwh')] AS demand_mwh,
       numbers[list_position(header, 'generation_mwh')] AS generation_mwh,
       numbers[list_position(header, 'peak_demand_mw')] AS peak_demand_mw,
       numbers[list_position(header, 'coal_share')] AS coal_share,
       numbers[list_position(header, 'gas_share')] AS gas_share,
       numbers[list_position(header, 'hydro_share')] AS hydro_share,
       numbers[list_position(header, 'nuclear_share')] AS nuclear_share,
       numbers[list_position(header, 'solar_share')] AS solar_share,
       numbers[list_position(header, 'wind_share')] AS wind_share,
       numbers[list_position(header, 'owid_co2')] AS owid_co2,
       numbers[list_position(header, 'owid_coal_co2')] AS owid_coal_co2,
       numbers[list_position(header, 'owid_oil_co2')] AS owid_oil_co2,
       numbers[list_position(header, 'owid_gas_co2')] AS owid_gas_co2,
       numbers[list_position(header, 'population')] AS population,
       numbers[list_position(header, 'owid_co2_per_capita')] AS owid_co2_per_capita
FROM {file_lines}
WHERE accepted
