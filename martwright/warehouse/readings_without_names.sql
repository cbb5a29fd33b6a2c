-- The export without its place names.
SELECT city_id, obs_year, obs_month, obs_day, avgtemperature FROM city_temps
