-- Each series' span and how much of it the stored rows fill.
SELECT series_id, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*) AS n_rows,
       count(DISTINCT obs_date) AS n_days, last_date - first_date + 1 AS expected_days,
       100 * n_rows / expected_days AS coverage_pct, expected_days - n_days AS missing_days
FROM grid_daily
GROUP BY series_id
