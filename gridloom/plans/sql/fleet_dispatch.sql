-- Every unit's output on its series' recent days.
WITH weather AS {recent_days}, sums AS (
    SELECT *, sum(min_mw) OVER fleet AS lowest, sum(cap_mw) OVER fleet AS highest,
           coalesce(sum(cap_mw - min_mw) OVER cheaper, 0) AS taken
    FROM {weather_units}
    WINDOW fleet AS (PARTITION BY series_id, obs_date),
           cheaper AS (fleet ORDER BY merit, unit_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT unit_id, obs_date, series_id,
       demand_gap_mw IS NOT NULL AND peak_demand_mw BETWEEN lowest AND highest AS feasible,
       if(feasible, least(min_mw + greatest(peak_demand_mw - lowest - taken, 0), cap_mw), NULL)
           AS output_mw
FROM sums
