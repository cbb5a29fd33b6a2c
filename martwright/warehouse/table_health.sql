-- The size of the export once it is published as the table "readings".
SELECT 'readings' AS tbl_name, 9 AS column_count, count(*) AS row_count FROM city_temps
