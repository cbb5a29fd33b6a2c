-- Values in a run of five equal days, and values over 30 degrees beyond both adjacent days.
WITH daily AS ({{daily_values}}),
runs AS (
    SELECT *, obs_date - (row_number() OVER equal_days)::INTEGER AS run
    FROM daily
    WINDOW equal_days AS (PARTITION BY city_id, avgtemperature ORDER BY obs_date)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY city_id, avgtemperature, run) AS run_length FROM runs
), compared AS (
    SELECT d.*, round(d.avgtemperature - b.avgtemperature, 6) AS over_before,
           round(d.avgtemperature - a.avgtemperature, 6) AS over_after
    FROM sized AS d
    LEFT JOIN daily AS b ON b.city_id = d.city_id AND b.obs_date = d.obs_date - 1
    LEFT JOIN daily AS a ON a.city_id = d.city_id AND a.obs_date = d.obs_date + 1
)
SELECT city_id, obs_date, avgtemperature,
       CASE
           WHEN run_length >= 5 THEN 'stuck'
           WHEN over_before > 30 AND over_after > 30 OR over_before < -30 AND over_after < -30
               THEN 'spike'
       END AS fault
FROM compared
WHERE fault IS NOT NULL
