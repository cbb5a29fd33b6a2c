-- The daily values after the latest message on each day has replaced, added or removed it.
WITH winners AS (SELECT * FROM ({{reading_history}}) WHERE valid_to IS NULL)
SELECT city_id, obs_date, avgtemperature, message_id FROM winners WHERE avgtemperature IS NOT NULL
UNION ALL
SELECT *, NULL FROM ({{daily_values}}) ANTI JOIN winners USING (city_id, obs_date)
