-- Rows, cities and missing-value markers of each registered country.
SELECT country, country_code,
       count(*) AS row_count,
       count(DISTINCT city_id) AS city_count,
       count(*) FILTER (avgtemperature = -99) AS sentinel_rows
FROM city_temps JOIN countries USING (country)
GROUP BY country, country_code
