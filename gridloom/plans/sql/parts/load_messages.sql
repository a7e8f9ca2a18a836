-- Every delivery of the load feed, with NaN as null.
SELECT message_id, series_id, obs_date, received_at,
       if(isnan(COLUMNS(* EXCLUDE (message_id, series_id, obs_date, received_at))), NULL,
          COLUMNS(* EXCLUDE (message_id, series_id, obs_date, received_at)))
FROM load_feed
