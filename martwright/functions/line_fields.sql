-- An expression: the unquoted fields of line_text. An unclosed quote runs to the line's end.
list_transform(
    regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*[^,]*|[^,]*)', 1),
    lambda field: CASE
        WHEN starts_with(field, '"')
        THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
        ELSE field
    END
)
