-- Each country's daily heating and cooling degrees, weighted by population.
SELECT country, obs_date, count(*) AS city_count, sum(population)::BIGINT AS covered_population,
       sum(greatest(65 - avgtemperature, 0) * population) / sum(population) AS heating,
       sum(greatest(avgtemperature - 65, 0) * population) / sum(population) AS cooling
FROM ({{daily_values}}) JOIN cities USING (city_id)
WHERE country IS NOT NULL AND population > 0
GROUP BY country, obs_date
