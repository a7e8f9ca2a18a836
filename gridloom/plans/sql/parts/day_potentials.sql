-- Every day with its solar and wind output.
WITH weather AS {days}
SELECT * FROM {weather_potentials}
