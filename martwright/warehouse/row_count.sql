-- The number of rows in the export.
SELECT count(*) AS row_count FROM city_temps
