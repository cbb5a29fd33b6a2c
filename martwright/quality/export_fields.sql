-- The data lines of the raw exports, with their fields as text and, where they are such, integers.
SELECT *,
       list_transform(fields, lambda field: CASE
           WHEN regexp_full_match(field, '[+-]?[0-9]+') THEN try_cast(field AS BIGINT)
       END) AS integers
FROM (SELECT *, {{line_fields}} AS fields FROM temp_lines)
WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
