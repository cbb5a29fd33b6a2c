-- Every data line as a row of the declared schema; what does not fit is null.
SELECT integers[1] AS city_id,
       nullif(fields[2], '') AS world_region,
       nullif(fields[3], '') AS country,
       nullif(fields[4], '') AS state_name,
       nullif(fields[5], '') AS city,
       try_cast(integers[6] AS INTEGER) AS obs_month,
       try_cast(integers[7] AS INTEGER) AS obs_day,
       try_cast(integers[8] AS INTEGER) AS obs_year,
       CASE
           WHEN regexp_full_match(
               fields[9], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN'
           ) THEN try_cast(fields[9] AS DOUBLE)
       END AS avgtemperature
FROM ({{export_fields}})
