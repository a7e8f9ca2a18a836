-- Weekly mean weather from the latest messages that came within two weeks.
WITH timely AS (
    SELECT * EXCLUDE (message_id, received_at)
    FROM {weather_messages}
    WHERE received_at::DATE - obs_date <= 14
    QUALIFY row_number() OVER (
        PARTITION BY series_id, obs_date ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT series_id, obs_date + (7 - isodow(obs_date))::INT AS week_end, count(*) AS n_days,
       avg(COLUMNS(* EXCLUDE (series_id, obs_date)))
FROM timely
GROUP BY series_id, week_end
