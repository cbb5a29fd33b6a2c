-- Readings by region, country and year, with subtotals and a grand total.
SELECT (3 - grouping(world_region) - grouping(country) - grouping(obs_year))::INTEGER AS depth,
       world_region, country, obs_year, count(*) AS row_count,
       count(DISTINCT city_id) AS city_count, favg(avgtemperature) AS mean_temp,
       min(avgtemperature) AS lowest, max(avgtemperature) AS highest
FROM ({{measured_readings}})
GROUP BY ROLLUP (world_region, country, obs_year)
HAVING row_count > 0
