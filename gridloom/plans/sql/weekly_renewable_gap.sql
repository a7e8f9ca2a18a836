-- Weekly mean demand and potential over each series' last year, empty weeks included.
WITH kept AS (
    SELECT *, obs_date + (7 - isodow(obs_date))::INT AS week_end
    FROM {renewable_potential}
    QUALIFY obs_date >= max(obs_date) OVER (PARTITION BY series_id) - 365
), weeks AS (
    SELECT series_id,
           unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY))::DATE AS week_end
    FROM kept
    GROUP BY series_id
)
SELECT series_id, week_end, count(obs_date) AS n_days, avg(peak_demand_mw) AS mean_demand_mw,
       avg(renewable_potential_mw) AS mean_renewable_mw,
       100 * mean_renewable_mw / nullif(mean_demand_mw, 0) AS coverage_pct,
       coalesce(mean_renewable_mw >= mean_demand_mw, false) AS is_surplus
FROM weeks LEFT JOIN kept USING (series_id, week_end)
GROUP BY series_id, week_end
