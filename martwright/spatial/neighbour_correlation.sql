-- The agreement of each pair of neighbours with at least 30 common days.
SELECT city_id, neighbour_id, count(*) AS common_days,
       avg(avgtemperature - other) AS mean_difference,
       CASE WHEN min(avgtemperature) < max(avgtemperature) AND min(other) < max(other)
            THEN corr(avgtemperature, other) END AS correlation
FROM ({{daily_values}}) JOIN ({{neighbour_values}}) USING (city_id, obs_date)
WHERE city_id < neighbour_id
GROUP BY city_id, neighbour_id
HAVING common_days >= 30
