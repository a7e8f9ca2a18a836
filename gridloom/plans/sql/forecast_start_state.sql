-- Each series' last date, next trend index and 30 latest known demands.
SELECT series_id, max(obs_date) AS last_date, count(*) AS next_trend,
       coalesce(list_reverse((list(peak_demand_mw ORDER BY obs_date DESC)
                              FILTER (peak_demand_mw IS NOT NULL))[:30]), []) AS recent_demand_mw,
       len(recent_demand_mw) = 30 AS is_ready
FROM {days}
GROUP BY series_id
