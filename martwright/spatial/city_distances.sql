-- The haversine distance of every ordered pair of located cities.
WITH located AS (
    SELECT city_id, radians(latitude) AS north, radians(longitude) AS east
    FROM cities
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
)
SELECT a.city_id, b.city_id AS neighbour_id,
       2 * 6371 * asin(sqrt(least(
           1,
           sin((a.north - b.north) / 2) ^ 2
               + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2
       ))) AS distance_km
FROM located AS a JOIN located AS b ON a.city_id <> b.city_id
