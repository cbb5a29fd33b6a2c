-- The first type that fits all values of each column of each file.
WITH cells AS ({{upload_cells}}),
shapes AS (
    SELECT *,
           regexp_full_match(field, '[+-]?[0-9]+') AS is_integer,
           regexp_matches(field, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
               AND try_cast(field[:10] AS DATE) IS NOT NULL AS has_date
    FROM cells
    WHERE line_no <> 1 AND field IS NOT NULL
), types AS (
    SELECT file_id, col_no, count(*) AS value_count,
           CASE
               WHEN bool_and(is_integer AND try_cast(field AS INTEGER) IS NOT NULL) THEN 'int'
               WHEN bool_and(is_integer AND try_cast(field AS BIGINT) IS NOT NULL) THEN 'bigint'
               WHEN bool_and(regexp_full_match(field, '[+-]?0*[0-9]{1,38}')) THEN 'decimal'
               WHEN bool_and(
                   regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN')
               ) THEN 'double'
               WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
               WHEN bool_and(has_date AND length(field) = 10) THEN 'date'
               WHEN bool_and(has_date AND regexp_full_match(
                   field[11:], '([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?'
               )) THEN 'timestamp'
           END AS data_type
    FROM shapes
    GROUP BY file_id, col_no
)
SELECT file_id, col_no, coalesce(data_type, 'string') AS data_type,
       coalesce(value_count, 0) AS value_count
FROM cells LEFT JOIN types USING (file_id, col_no)
WHERE line_no = 1
