-- One row per series and day.
SELECT DISTINCT * FROM {stored_days}
