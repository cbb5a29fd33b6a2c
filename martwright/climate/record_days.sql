-- Days beyond all values of the same calendar day in at least two earlier years.
WITH daily AS ({{daily_values}})
SELECT d.city_id, d.obs_date,
       CASE WHEN d.avgtemperature < min(e.avgtemperature) THEN 'low'
            WHEN d.avgtemperature > max(e.avgtemperature) THEN 'high' END AS record_kind,
       d.avgtemperature,
       if(record_kind = 'low', min(e.avgtemperature), max(e.avgtemperature)) AS previous_record,
       year(if(
           record_kind = 'low',
           first(e.obs_date ORDER BY e.avgtemperature, e.obs_date),
           first(e.obs_date ORDER BY e.avgtemperature DESC, e.obs_date)
       ))::INTEGER AS previous_year,
       count(*)::INTEGER AS earlier_years
FROM daily AS d
JOIN daily AS e
  ON e.city_id = d.city_id AND month(e.obs_date) = month(d.obs_date)
 AND day(e.obs_date) = day(d.obs_date) AND e.obs_date < d.obs_date
GROUP BY d.city_id, d.obs_date, d.avgtemperature
HAVING earlier_years >= 2 AND record_kind IS NOT NULL
