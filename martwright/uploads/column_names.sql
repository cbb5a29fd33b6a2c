-- Each header field, with blank and repeated names repaired.
SELECT file_id, col_no, field AS raw_name,
       CASE
           WHEN field IS NULL THEN '_c' || (col_no - 1)
           WHEN count(*) OVER (PARTITION BY file_id, lower(field)) > 1 THEN field || (col_no - 1)
           ELSE field
       END AS col_name
FROM ({{upload_cells}})
WHERE line_no = 1
