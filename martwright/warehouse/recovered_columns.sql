WITH valid AS (
    SELECT city_id, avgtemperature FROM city_temps WHERE avgtemperature <> -99
), counts AS (
    FROM (UNPIVOT (SELECT 'all_readings' AS tbl_name, count(*) AS row_count, count(COLUMNS(*))
                   FROM city_temps) ON COLUMNS(* EXCLUDE (tbl_name, row_count)))
    UNION ALL
    FROM (UNPIVOT (SELECT 'valid_readings' AS tbl_name, count(*) AS row_count, count(COLUMNS(*))
                   FROM valid) ON COLUMNS(* EXCLUDE (tbl_name, row_count)))
    UNION ALL
    FROM (UNPIVOT (SELECT 'city_register' AS tbl_name, count(*) AS row_count, count(COLUMNS(*))
                   FROM cities) ON COLUMNS(* EXCLUDE (tbl_name, row_count)))
    UNION ALL
    SELECT 'no_readings', 0, column_name, 0 FROM (DESCRIBE city_temps)
), columns AS (
    SELECT false AS of_register, row_number() OVER () AS place, * FROM (DESCRIBE city_temps)
    UNION ALL
    SELECT true, row_number() OVER (), * FROM (DESCRIBE cities)
)
SELECT tbl_name, row_number() OVER (PARTITION BY tbl_name ORDER BY place)::INTEGER AS col_no,
       name AS col_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        ELSE lower(column_type) END AS data_type,
       row_count, value AS value_count
FROM counts JOIN columns ON name = column_name AND of_register = (tbl_name = 'city_register')
