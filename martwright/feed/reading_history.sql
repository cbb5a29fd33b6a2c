-- Every message on a city and date, with the period in which it was the latest.
SELECT city_id, obs_date, (row_number() OVER reading)::INTEGER AS version_no, message_id,
       CASE WHEN withdrawn IS NOT TRUE AND isfinite(avgtemperature) AND avgtemperature <> -99
            THEN avgtemperature END AS avgtemperature,
       sent_at AS valid_from, lead(sent_at) OVER reading AS valid_to
FROM (SELECT DISTINCT * FROM temp_feed WHERE city_id IS NOT NULL AND obs_date IS NOT NULL)
WINDOW reading AS (PARTITION BY city_id, obs_date ORDER BY sent_at, message_id)
