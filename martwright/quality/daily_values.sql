-- One value per city and day.
SELECT city_id, obs_date, avgtemperature FROM ({{clean_daily}})
