-- Whether each run's parameters were complete and safe.
WITH judged AS (
    SELECT run_id, target,
           trim(regexp_replace(regexp_replace(src, '^s3a://', ''), '/+', '/', 'g'), '/') AS source,
           CASE
               WHEN list_contains(list_transform(
                   [src, bucket_name, datamart_folder, db_name, tbl_name, select_text],
                   lambda parameter: trim(coalesce(parameter, ''), ' ')
               ), '') THEN 'missing_parameter'
               WHEN regexp_matches(db_name || tbl_name, '[^A-Za-z0-9_]') THEN 'bad_name'
               WHEN starts_with(source || '/', target || '/') THEN 'source_in_target'
               ELSE 'ok'
           END AS verdict
    FROM ({{run_targets}})
)
SELECT run_id, verdict,
       CASE WHEN verdict IN ('ok', 'source_in_target') THEN 's3a://' || target END AS target_uri
FROM judged
