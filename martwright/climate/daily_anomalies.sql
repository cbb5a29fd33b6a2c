-- Each daily value against the mean and spread of its city's calendar month.
SELECT *, avg(avgtemperature) OVER same_month AS normal_temp,
       avgtemperature - normal_temp AS anomaly,
       CASE WHEN min(avgtemperature) OVER same_month < max(avgtemperature) OVER same_month
            THEN anomaly / stddev_samp(avgtemperature) OVER same_month END AS z_score
FROM ({{daily_values}})
WINDOW same_month AS (PARTITION BY city_id, month(obs_date))
