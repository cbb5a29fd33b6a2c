-- Daily values more than 15 degrees from the median of at least three neighbours.
SELECT city_id, obs_date, avgtemperature, count(*) AS neighbour_count,
       median(other) AS neighbour_median
FROM ({{daily_values}}) JOIN ({{neighbour_values}}) USING (city_id, obs_date)
GROUP BY city_id, obs_date, avgtemperature
HAVING neighbour_count >= 3 AND round(abs(avgtemperature - neighbour_median), 6) > 15
