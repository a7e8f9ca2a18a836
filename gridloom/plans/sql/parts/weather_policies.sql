-- For the same days, each source's output under the three dispatch policies.
SELECT *,
       min_mw + CASE WHEN policy_name = 'naive' THEN if(energy_source = 'coal', spare, 0)
                     ELSE greatest(least(spare - (sum(room) OVER turn - room), room), 0) END AS mw
FROM (SELECT *, unnest(['optimal', 'priority_fill', 'naive']) AS policy_name FROM {weather_offers})
WINDOW turn AS (PARTITION BY series_id, obs_date, policy_name
                ORDER BY if(policy_name = 'optimal', 0.6 * cost + 0.4 * 8 * factor, priority))
