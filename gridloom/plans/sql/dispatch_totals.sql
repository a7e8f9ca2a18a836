-- Cost, CO2 and curtailment of the three dispatch policies over the recent days.
WITH weather AS {recent_days}
SELECT series_id, policy_name, count(DISTINCT obs_date) AS n_days,
       24 * sum(mw * cost) AS total_cost, 24 * sum(mw * factor) / 1000 AS total_tonnes,
       24 * sum(room - mw) FILTER (max_mw IS NULL) AS curtailed_mwh,
       total_cost / 1e7 AS total_cost_crore
FROM {weather_policies}
GROUP BY series_id, policy_name
