-- Each series' mean weekly coverage over its last year, and its fully covered weeks.
SELECT series_id,
       CASE WHEN bool_and(mean_demand_mw <> 0) FILTER (mean_renewable_mw IS NOT NULL)
            THEN avg(coverage_pct) END AS mean_coverage_pct,
       count(*) FILTER (is_surplus) AS surplus_weeks
FROM {weekly_renewable_gap}
GROUP BY series_id
