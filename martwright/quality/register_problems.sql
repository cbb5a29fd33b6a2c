-- The export's rows that do not name their city exactly as the register does.
WITH judged AS (
    SELECT t.city_id,
           CASE
               WHEN c.city_id IS NULL THEN 'unknown_id'
               WHEN lower(nfc_normalize(trim(t.country, ' ')))
                   IS DISTINCT FROM lower(nfc_normalize(trim(c.country, ' '))) THEN 'other_country'
               WHEN lower(nfc_normalize(trim(t.city, ' ')))
                   IS DISTINCT FROM lower(nfc_normalize(trim(c.city, ' '))) THEN 'other_name'
               WHEN t.country IS DISTINCT FROM c.country OR t.city IS DISTINCT FROM c.city
                   THEN 'spelling'
           END AS problem
    FROM city_temps AS t LEFT JOIN cities AS c ON t.city_id = c.city_id
)
SELECT city_id, problem, count(*) AS row_count
FROM judged
WHERE city_id IS NOT NULL AND problem IS NOT NULL
GROUP BY ALL
