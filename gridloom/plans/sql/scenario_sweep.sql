-- Each area's yearly emissions as 0 to 70 points move from coal to solar and wind.
WITH shifts AS (
    SELECT *, shift_pp / 100 AS shift
    FROM (SELECT *, unnest(generate_series(0, 70, 5))::INT AS shift_pp FROM {days})
), totals AS (
    SELECT area_id, year(obs_date)::INT AS obs_year, shift_pp, count(*) AS n_days,
           sum(shifted) / 1e6 AS emissions_mt,
           count(*) FILTER (coal_share <= shift) AS coal_free_days
    FROM {shifted_tonnes}
    WHERE shifted IS NOT NULL
    GROUP BY ALL
)
SELECT area_id, obs_year, shift_pp, n_days, emissions_mt,
       100 * emissions_mt / nullif(first(emissions_mt) OVER sweep, 0) AS remaining_pct,
       coal_free_days
FROM totals
WINDOW sweep AS (PARTITION BY area_id, obs_year ORDER BY shift_pp)
