-- Nulls, distinct values and the commonest value's rows per column. Adding 0 turns -0.0 into 0.0.
WITH as_text AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * REPLACE (avgtemperature + 0 AS avgtemperature) FROM city_temps)
), frequencies AS (
    SELECT col_name, value, count(*) AS n
    FROM as_text UNPIVOT INCLUDE NULLS (value FOR col_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name AS col_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM (DESCRIBE city_temps) LEFT JOIN frequencies ON col_name = column_name
GROUP BY column_name
