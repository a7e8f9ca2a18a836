-- Yearly cost, CO2 and curtailment of the three dispatch policies.
WITH weather AS {days}
SELECT series_id, year(obs_date)::INT AS obs_year, policy_name, count(DISTINCT obs_date) AS n_days,
       24 * sum(mw * cost) AS total_cost, 24 * sum(mw * factor) / 1000 AS total_tonnes,
       24 * sum(room - mw) FILTER (max_mw IS NULL) AS curtailed_mwh
FROM {weather_policies}
GROUP BY ALL
