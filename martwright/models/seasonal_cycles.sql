-- The least-squares sine wave of each city, with the error taken from its residuals.
WITH terms AS (
    SELECT city_id, avgtemperature AS y, 2 * pi() * (obs_date - DATE '1970-01-01') / 365.25 AS w,
           cos(w) AS c, sin(w) AS s
    FROM ({{daily_values}})
), fits AS (
    SELECT city_id, 1 - regr_slope(s, c) * regr_slope(c, s) AS independence,
           (regr_slope(y, c) - regr_slope(y, s) * regr_slope(s, c)) / independence AS cos_part,
           (regr_slope(y, s) - regr_slope(y, c) * regr_slope(c, s)) / independence AS sin_part,
           avg(y) - cos_part * avg(c) - sin_part * avg(s) AS mean_level
    FROM terms
    GROUP BY city_id
    HAVING count(*) >= 365
)
SELECT city_id, count(*) AS day_count, mean_level, cos_part, sin_part,
       sqrt(avg((y - mean_level - cos_part * c - sin_part * s) ^ 2)) AS rmse
FROM terms JOIN fits USING (city_id)
GROUP BY city_id, mean_level, cos_part, sin_part
