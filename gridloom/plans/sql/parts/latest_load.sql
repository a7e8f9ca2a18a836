-- The load message in force for each series and day.
SELECT * EXCLUDE (received_at)
FROM {load_messages}
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY series_id, obs_date ORDER BY received_at DESC, message_id DESC) = 1
