-- All readings that are not missing, numbered from coldest to warmest.
SELECT row_number() OVER (
           ORDER BY avgtemperature, city_id NULLS FIRST, obs_year NULLS FIRST,
                    obs_month NULLS FIRST, obs_day NULLS FIRST
       ) AS row_no,
       avgtemperature, city_id, obs_year, obs_month, obs_day
FROM city_temps
WHERE avgtemperature <> -99
