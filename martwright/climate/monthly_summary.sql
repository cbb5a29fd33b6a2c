-- Each city's months, beside the mean of the same month one year earlier.
WITH months AS (
    SELECT city_id, date_trunc('month', obs_date)::DATE AS month_start, count(*) AS day_count,
           avg(avgtemperature) AS mean_temp, min(avgtemperature) AS lowest,
           max(avgtemperature) AS highest, stddev_samp(avgtemperature) AS std_dev
    FROM ({{daily_values}})
    GROUP BY ALL
)
SELECT this.*, earlier.mean_temp AS mean_year_before
FROM months AS this
LEFT JOIN months AS earlier
  ON earlier.city_id = this.city_id AND earlier.month_start = this.month_start - INTERVAL 1 YEAR
