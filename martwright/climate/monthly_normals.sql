-- Each city's twelve calendar-month means, and their range if all exist.
WITH means AS (
    SELECT city_id, month(obs_date) AS month, avg(avgtemperature) AS mean
    FROM ({{daily_values}})
    GROUP BY ALL
), years AS (
    SELECT city_id, map_from_entries(list((month, mean))) AS m,
           CASE WHEN count(*) = 12 THEN max(mean) - min(mean) END AS annual_range
    FROM means
    GROUP BY city_id
)
SELECT city_id, m[1] AS m01, m[2] AS m02, m[3] AS m03, m[4] AS m04, m[5] AS m05, m[6] AS m06,
       m[7] AS m07, m[8] AS m08, m[9] AS m09, m[10] AS m10, m[11] AS m11, m[12] AS m12, annual_range
FROM years
