-- Connected sets of frost days. Every day on which a city's frost begins is followed along all
-- links, and each frost day belongs to the earliest such beginning that reaches it.
WITH RECURSIVE frost AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY obs_date, city_id) AS node, *
    FROM ({{daily_values}})
    WHERE avgtemperature < 32
), links AS MATERIALIZED (
    SELECT a.node, b.node AS other, b.obs_date < a.obs_date AS goes_back
    FROM frost AS a JOIN frost AS b ON a.city_id = b.city_id AND abs(a.obs_date - b.obs_date) = 1
    UNION ALL
    SELECT a.node, b.node, false
    FROM frost AS a
    JOIN ({{city_distances}}) AS near ON near.city_id = a.city_id AND distance_km <= 50
    JOIN frost AS b ON b.city_id = neighbour_id AND b.obs_date = a.obs_date
), reached(node, origin) AS (
    SELECT node, node FROM frost WHERE node NOT IN (SELECT node FROM links WHERE goes_back)
    UNION
    SELECT other, origin FROM reached JOIN links USING (node) WHERE other > origin
)
SELECT min(obs_date) AS start_date, arg_min(city_id, node) AS first_city_id,
       max(obs_date) AS end_date, count(DISTINCT city_id) AS city_count, count(*) AS frost_days,
       min(avgtemperature) AS lowest
FROM frost JOIN (SELECT node, min(origin) AS event FROM reached GROUP BY node) USING (node)
GROUP BY event
