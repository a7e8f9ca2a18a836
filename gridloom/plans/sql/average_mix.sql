-- Each source's mean optimal output and its share of the summed means.
WITH means AS (
    SELECT series_id, energy_source, count(*) AS n_days, avg(output_mw) AS mean_mw
    FROM {optimal_outputs}
    GROUP BY ALL
)
SELECT *, 100 * mean_mw / sum(mean_mw) OVER series AS share_pct,
       100 * sum(mean_mw) FILTER (energy_source IN ('solar', 'wind')) OVER series
           / sum(mean_mw) OVER series AS solar_wind_pct
FROM means
WINDOW series AS (PARTITION BY series_id)
