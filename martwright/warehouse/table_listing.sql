-- Two published tables and the session's source view.
SELECT *
FROM (
    VALUES ('weather_mart', 'all_readings', false),
           ('weather_mart', 'valid_readings', false),
           ('', '_src_', true)
) AS listing(namespace, tableName, isTemporary)
