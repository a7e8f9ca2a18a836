-- Every delivery of the weather feed, with NaN and the placeholder as null.
SELECT message_id, series_id, obs_date, received_at,
       if(isnan(COLUMNS(* EXCLUDE (message_id, series_id, obs_date, received_at))), NULL,
          nullif(COLUMNS(* EXCLUDE (message_id, series_id, obs_date, received_at)), -999))
FROM weather_feed
