-- The optimal mix as stacked bands.
SELECT series_id, obs_date, energy_source, stack_position, output_mw,
       sum(output_mw) OVER stack - output_mw AS lower_mw, sum(output_mw) OVER stack AS upper_mw
FROM {optimal_outputs}
WINDOW stack AS (PARTITION BY series_id, obs_date ORDER BY stack_position)
