-- The daily table with absent days added and missing values filled.
WITH calendar AS {full_calendar}
SELECT * FROM {filled_calendar}
