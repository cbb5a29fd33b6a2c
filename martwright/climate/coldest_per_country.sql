-- Each country's 20 lowest readings that are not missing.
SELECT country,
       row_number() OVER (
           PARTITION BY country
           ORDER BY avgtemperature, city_id NULLS FIRST, obs_year NULLS FIRST,
                    obs_month NULLS FIRST, obs_day NULLS FIRST
       )::INTEGER AS row_no,
       avgtemperature, city_id, obs_year, obs_month, obs_day
FROM city_temps
WHERE country IS NOT NULL AND avgtemperature <> -99
QUALIFY row_no <= 20
