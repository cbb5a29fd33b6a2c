-- The highest valid value of each city and day.
WITH dated AS (
    SELECT *, try(make_date(obs_year, obs_month, obs_day)) AS obs_date
    FROM city_temps
    WHERE obs_year BETWEEN 1900 AND 2100
)
SELECT city_id, obs_date, max(avgtemperature) AS avgtemperature, count(*) AS source_rows,
       count(DISTINCT avgtemperature) > 1 AS conflicting
FROM dated
WHERE city_id IS NOT NULL AND obs_date IS NOT NULL
  AND isfinite(avgtemperature) AND avgtemperature <> -99
GROUP BY city_id, obs_date
