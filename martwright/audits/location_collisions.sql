-- Ordered pairs of different tables whose folders are the same or nested.
WITH claims AS (
    SELECT DISTINCT qualified_name, target FROM ({{run_targets}}) WHERE exit_code = 0
)
SELECT writer.qualified_name AS writer_table, writer.target AS writer_path,
       victim.qualified_name AS victim_table, victim.target AS victim_path,
       CASE WHEN writer.target = victim.target THEN 'same' ELSE 'nested' END AS overlap
FROM claims AS writer
JOIN claims AS victim
  ON writer.qualified_name <> victim.qualified_name
 AND starts_with(victim.target || '/', writer.target || '/')
