-- The monthly summary rebuilt in full, marking the months that a message names.
SELECT city_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS day_count,
       avg(avgtemperature) AS mean_temp,
       bool_or(date_trunc('month', obs_date) IN (
           SELECT date_trunc('month', obs_date) FROM ({{reading_history}})
       )) AS rewritten
FROM ({{merged_daily}})
GROUP BY city_id, month_start
