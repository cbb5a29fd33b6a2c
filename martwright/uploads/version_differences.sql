-- The data lines that each file keeps, adds and removes against the file before it.
WITH texts AS (
    SELECT file_id, line_text, count(*) AS n
    FROM upload_lines
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
    GROUP BY ALL
), pairs AS (
    SELECT file_id AS newer,
           lag(file_id) OVER (PARTITION BY src_folder ORDER BY arrived_at, file_id) AS older
    FROM upload_files
), totals AS (
    SELECT newer, older,
           (SELECT coalesce(sum(n), 0) FROM texts WHERE file_id = newer) AS new_rows,
           (SELECT coalesce(sum(n), 0) FROM texts WHERE file_id = older) AS old_rows,
           (SELECT coalesce(sum(least(a.n, b.n)), 0)
            FROM texts AS a JOIN texts AS b USING (line_text)
            WHERE a.file_id = newer AND b.file_id = older) AS kept
    FROM pairs
    WHERE older IS NOT NULL
)
SELECT newer AS file_id, older AS previous_file_id, kept::BIGINT AS kept_rows,
       (new_rows - kept)::BIGINT AS added_rows, (old_rows - kept)::BIGINT AS removed_rows
FROM totals
