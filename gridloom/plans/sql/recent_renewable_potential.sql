-- The daily potentials of each series' last two years.
SELECT *
FROM {renewable_potential}
QUALIFY obs_date >= max(obs_date) OVER (PARTITION BY series_id) - 730
