-- The rank of each reading within its country, and the share of readings at or below it.
SELECT country, city_id, obs_year, obs_month, obs_day, avgtemperature,
       rank() OVER ascending AS cold_rank, cume_dist() OVER ascending AS share_at_or_below
FROM ({{measured_readings}})
WHERE country IS NOT NULL
WINDOW ascending AS (PARTITION BY country ORDER BY avgtemperature)
