-- The enclosing statement's table "shifts" with the CO2 after moving the share "shift" off coal.
SELECT *, CASE WHEN coal_share < shift THEN 0 ELSE coal_share - shift END AS coal,
       solar_share + shift * solar_share / nullif(solar_share + wind_share, 0) AS solar,
       wind_share + shift * wind_share / nullif(solar_share + wind_share, 0) AS wind,
       generation_mwh * (950 * coal + 450 * gas_share + 24 * hydro_share + 12 * nuclear_share
                         + 41 * solar + 11 * wind)
       / nullif(coal + gas_share + hydro_share + nuclear_share + solar + wind, 0) / 1000 AS shifted
FROM shifts
