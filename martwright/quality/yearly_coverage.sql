-- How each city's rows of a year divide into misdated, missing, valid and surplus ones.
WITH classed AS (
    SELECT city_id, obs_year, try(make_date(obs_year, obs_month, obs_day)) AS day,
           coalesce(isfinite(avgtemperature) AND avgtemperature <> -99, false) AS measured
    FROM city_temps
    WHERE city_id IS NOT NULL AND obs_year BETWEEN 1900 AND 2100
)
SELECT city_id, obs_year,
       count(*) FILTER (day IS NULL) AS bad_date_rows,
       count(day) FILTER (NOT measured) AS missing_rows,
       count(DISTINCT day) FILTER (measured) AS valid_days,
       count(day) FILTER (measured) - valid_days AS surplus_rows,
       valid_days / dayofyear(make_date(obs_year, 12, 31)) AS coverage
FROM classed
GROUP BY city_id, obs_year
