-- One row per field of every header and data line; empty fields are null.
SELECT file_id, line_no, generate_subscripts(fields, 1)::INTEGER AS col_no,
       nullif(unnest(fields), '') AS field
FROM (
    SELECT file_id, line_no, {{line_fields}} AS fields
    FROM upload_lines
    WHERE line_no = 1 OR trim(line_text, ' ') <> ''
)
