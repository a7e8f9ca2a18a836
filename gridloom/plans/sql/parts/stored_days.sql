-- The daily table as stored, repeats included, with NaN as null.
SELECT series_id, obs_date, area_id,
       if(isnan(COLUMNS(* EXCLUDE (series_id, obs_date, area_id))), NULL,
          COLUMNS(* EXCLUDE (series_id, obs_date, area_id)))
FROM grid_daily
