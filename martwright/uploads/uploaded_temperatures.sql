-- The rows of all files with a city, a date and a temperature, matched by header name.
WITH split AS (SELECT *, {{line_fields}} AS fields FROM upload_lines),
headers AS (
    SELECT file_id, list_transform(fields, lambda name: lower(name)) AS names
    FROM split
    WHERE line_no = 1
), picked AS (
    SELECT file_id, line_no,
           nullif(fields[list_position(names, 'city')], '') AS city,
           fields[list_position(names, 'date')] AS d,
           fields[list_position(names, 'avgtemperature')] AS t,
           fields[list_position(names, 'humidity')] AS h
    FROM split JOIN headers USING (file_id)
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
      AND list_has_all(names, ['city', 'date', 'avgtemperature'])
)
SELECT file_id, line_no, city,
       CASE WHEN regexp_full_match(d, '(19[0-9]{2}|20[0-9]{2}|2100)-[0-9]{2}-[0-9]{2}')
            THEN try_cast(d AS DATE) END AS obs_date,
       CASE WHEN regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(t AS DOUBLE))
            THEN try_cast(t AS DOUBLE) END AS avgtemperature,
       CASE WHEN regexp_full_match(h, '[+-]?[0-9]+') THEN try_cast(h AS INTEGER) END AS humidity
FROM picked
