-- The slope of value on year, both taken relative to their calendar month's means.
WITH centred AS (
    SELECT city_id, year(obs_date) - avg(year(obs_date)) OVER same_month AS x,
           avgtemperature - avg(avgtemperature) OVER same_month AS y
    FROM ({{daily_values}})
    WINDOW same_month AS (PARTITION BY city_id, month(obs_date))
)
SELECT city_id, count(*) AS day_count, 10 * sum(x * y) / sum(x * x) AS trend_per_decade
FROM centred
GROUP BY city_id
HAVING day_count >= 730
