-- The lowest value with at least 1, 25, 50, 75 and 99 percent of the readings at or below it.
WITH sorted AS (
    SELECT country, count(*) AS n, list_sort(list(avgtemperature)) AS readings
    FROM ({{measured_readings}})
    WHERE country IS NOT NULL
    GROUP BY country
)
SELECT country, n AS row_count, readings[(n + 99) // 100] AS p01,
       readings[(25 * n + 99) // 100] AS p25, readings[(50 * n + 99) // 100] AS p50,
       readings[(75 * n + 99) // 100] AS p75, readings[(99 * n + 99) // 100] AS p99
FROM sorted
