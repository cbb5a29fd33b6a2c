-- Each run with its table's name in lower case and its tidied target path.
SELECT *,
       lower(db_name || '.' || tbl_name) AS qualified_name,
       trim(
           regexp_replace(bucket_name || '/' || datamart_folder || '/' || tbl_name, '/+', '/', 'g'),
           '/'
       ) AS target
FROM publish_runs
