-- The factor on capacity that serves 80% of an area's demand, from all its days in sorted order.
WITH counted AS (
    SELECT area_id, series_id, obs_date, peak_demand_mw AS demand,
           renewable_potential_mw AS potential, demand / nullif(potential, 0) AS saturates_at
    FROM {day_potentials}
    WHERE potential IS NOT NULL AND demand > 0
), pieces AS (
    SELECT *, sum(demand) OVER area AS total,
           sum(demand) OVER rising - demand AS saturated,
           sum(potential) OVER (rising ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS growing
    FROM counted
    WINDOW area AS (PARTITION BY area_id),
           rising AS (PARTITION BY area_id ORDER BY saturates_at NULLS LAST, series_id, obs_date)
)
SELECT area_id, count(*) AS n_days,
       100 * sum(least(demand, potential)) / sum(demand) AS current_served_pct,
       arg_min((0.8 * total - saturated) / growing, saturated)
           FILTER ((saturated + saturates_at * growing) / total >= 0.8) AS capacity_multiple
FROM pieces
GROUP BY area_id
