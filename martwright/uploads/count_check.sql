-- Each file's data lines and ragged lines, against the declared number.
WITH widths AS (SELECT *, len({{line_fields}}) AS width FROM upload_lines),
headers AS (SELECT file_id, width AS expected FROM widths WHERE line_no = 1),
records AS (SELECT file_id, width FROM widths WHERE line_no <> 1 AND trim(line_text, ' ') <> '')
SELECT file_id, declared_rows,
       count(width) AS data_rows,
       count(*) FILTER (width <> expected) AS ragged_rows,
       CASE
           WHEN expected IS NULL THEN 'no_header'
           WHEN declared_rows IS NULL THEN 'undeclared'
           WHEN count(width) < declared_rows THEN 'too_few'
           WHEN count(width) > declared_rows THEN 'too_many'
           ELSE 'ok'
       END AS verdict
FROM upload_files LEFT JOIN headers USING (file_id) LEFT JOIN records USING (file_id)
GROUP BY file_id, declared_rows, expected
