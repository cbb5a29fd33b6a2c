-- For each city, every daily value of every other city within 50 km.
SELECT near.city_id, neighbour_id, obs_date, avgtemperature AS other
FROM ({{city_distances}}) AS near JOIN ({{daily_values}}) AS daily ON daily.city_id = neighbour_id
WHERE distance_km <= 50
