-- What is wrong with each data line, or its reading if nothing is.
WITH parsed AS (
    SELECT *,
           CASE WHEN integers[8] BETWEEN 1900 AND 2100
                THEN try(make_date(integers[8], integers[6], integers[7])) END AS day,
           CASE WHEN regexp_full_match(fields[9], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                THEN try_cast(fields[9] AS DOUBLE) END AS value
    FROM ({{export_fields}})
)
SELECT export_id, line_no,
       CASE
           WHEN NOT regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+')
               THEN 'bad_quotes'
           WHEN len(fields) <> 9 THEN 'field_count'
           WHEN fields[1] = 'CityId' THEN 'header'
           WHEN integers[1] IS NULL THEN 'bad_id'
           WHEN day IS NULL THEN 'bad_date'
           WHEN fields[9] IN ('', 'NaN') OR value = -99 THEN 'missing'
           WHEN isfinite(value) THEN 'ok'
           ELSE 'bad_value'
       END AS verdict,
       CASE WHEN verdict = 'ok' THEN integers[1] END AS city_id,
       CASE WHEN verdict = 'ok' THEN day END AS obs_date,
       CASE WHEN verdict = 'ok' THEN value END AS avgtemperature
FROM parsed
