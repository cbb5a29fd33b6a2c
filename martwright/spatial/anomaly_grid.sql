-- The mean monthly anomaly of the cities in each five-degree cell.
WITH anomalies AS (
    SELECT city_id, month_start, mean_temp - avg(mean_temp) OVER same_month AS anomaly
    FROM ({{monthly_summary}})
    WHERE day_count >= 20
    WINDOW same_month AS (PARTITION BY city_id, month(month_start))
    QUALIFY count(*) OVER same_month >= 2
)
SELECT if(latitude = 90, 85, floor(latitude / 5) * 5)::INTEGER AS cell_south,
       if(longitude = 180, -180, floor(longitude / 5) * 5)::INTEGER AS cell_west,
       month_start, count(*) AS city_count, avg(anomaly) AS mean_anomaly
FROM anomalies JOIN cities USING (city_id)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
GROUP BY ALL
