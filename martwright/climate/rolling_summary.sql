-- The values of each date and the 29 dates before it.
SELECT city_id, obs_date, count(*) OVER recent AS day_count,
       avg(avgtemperature) OVER recent AS mean_temp,
       min(avgtemperature) OVER recent AS lowest, max(avgtemperature) OVER recent AS highest
FROM ({{daily_values}})
WINDOW recent AS (PARTITION BY city_id ORDER BY obs_date RANGE INTERVAL 29 DAYS PRECEDING)
