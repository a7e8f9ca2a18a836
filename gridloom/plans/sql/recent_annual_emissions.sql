-- The yearly emissions of each series' last eight years.
SELECT *
FROM {annual_emissions}
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY obs_year DESC) <= 8
