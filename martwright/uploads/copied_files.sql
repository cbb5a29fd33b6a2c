-- Files with the same lines, in the same order, as an earlier file of their folder.
WITH contents AS (
    SELECT file_id, list(line_text ORDER BY line_no) AS lines FROM upload_lines GROUP BY file_id
)
SELECT file_id, src_folder,
       first(file_id) OVER (PARTITION BY src_folder, lines ORDER BY arrived_at, file_id)
           AS original_file_id,
       len(lines) AS line_count
FROM upload_files JOIN contents USING (file_id)
QUALIFY file_id <> original_file_id
