-- Tables whose source received files after their last good run.
WITH runs AS (SELECT * FROM ({{run_targets}}) WHERE qualified_name IS NOT NULL),
good AS (
    SELECT * FROM runs
    WHERE exit_code = 0
    QUALIFY row_number() OVER (
        PARTITION BY qualified_name ORDER BY submitted_at DESC, run_id DESC
    ) = 1
)
SELECT qualified_name, run_id, count(*) AS pending_files, min(arrived_at) AS oldest_pending_at,
       (SELECT count(*) FROM runs
        WHERE runs.qualified_name = good.qualified_name
          AND runs.submitted_at > good.submitted_at AND runs.exit_code <> 0) AS failed_since
FROM good
JOIN upload_files ON rtrim(src, '/') = rtrim(src_folder, '/') AND arrived_at > submitted_at
GROUP BY qualified_name, run_id, submitted_at
