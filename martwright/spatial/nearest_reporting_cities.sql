-- The three nearest other cities with a usable temperature, by whole metres and then by id.
SELECT city_id,
       row_number() OVER (
           PARTITION BY city_id ORDER BY round(distance_km * 1000), neighbour_id
       )::INTEGER AS row_no,
       neighbour_id, distance_km
FROM ({{city_distances}})
WHERE neighbour_id IN (SELECT city_id FROM ({{measured_readings}}))
QUALIFY row_no <= 3
