-- Each series' last date and the 90 days before it.
SELECT * FROM {days} QUALIFY obs_date >= max(obs_date) OVER (PARTITION BY series_id) - 90
