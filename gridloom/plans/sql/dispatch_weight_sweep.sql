-- Cost and CO2 of the recent days' optimal dispatch under eleven weightings.
WITH weather AS {recent_days}, outputs AS (
    SELECT *, min_mw + greatest(least(spare - (sum(room) OVER turn - room), room), 0) AS mw
    FROM (SELECT *, unnest(generate_series(0, 100, 10))::INT AS cost_weight_pct
          FROM {weather_offers})
    WINDOW turn AS (PARTITION BY series_id, obs_date, cost_weight_pct
                    ORDER BY cost_weight_pct * cost + (100 - cost_weight_pct) * 8 * factor)
)
SELECT series_id, cost_weight_pct, count(DISTINCT obs_date) AS n_days,
       24 * sum(mw * cost) AS total_cost, 24 * sum(mw * factor) / 1000 AS total_tonnes
FROM outputs
GROUP BY ALL
