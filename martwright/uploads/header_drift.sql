-- Files whose header differs from that of the file before them in their folder.
WITH headers AS (
    SELECT file_id, list_transform({{line_fields}}, lambda name: lower(name)) AS names
    FROM upload_lines
    WHERE line_no = 1
), successions AS (
    SELECT file_id, src_folder, names,
           lag(file_id) OVER folder AS previous_file_id, lag(names) OVER folder AS earlier
    FROM upload_files JOIN headers USING (file_id)
    WINDOW folder AS (PARTITION BY src_folder ORDER BY arrived_at, file_id)
)
SELECT file_id, src_folder, previous_file_id,
       list_sort(list_distinct([n FOR n IN names IF NOT list_contains(earlier, n)])) AS added,
       list_sort(list_distinct([n FOR n IN earlier IF NOT list_contains(names, n)])) AS removed,
       names[:len(earlier)] <> earlier[:len(names)] AS shifted
FROM successions
WHERE names <> earlier
