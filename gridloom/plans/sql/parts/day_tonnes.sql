-- Every day with the CO2 of its mix as given.
SELECT *, generation_mwh * (950 * coal_share + 450 * gas_share + 24 * hydro_share
                            + 12 * nuclear_share + 41 * solar_share + 11 * wind_share)
          / 1000 AS tonnes
FROM {days}
