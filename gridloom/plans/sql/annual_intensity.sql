-- Each series' mean carbon intensity per year.
SELECT series_id, obs_year, mean_intensity_g_per_kwh FROM {annual_emissions}
