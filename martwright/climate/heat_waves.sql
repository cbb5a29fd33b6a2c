-- Runs of three or more consecutive dates above the city's 95th percentile.
WITH daily AS ({{daily_values}}),
thresholds AS (
    SELECT city_id, list_sort(list(avgtemperature))[(95 * count(*) + 99) // 100] AS threshold
    FROM daily
    GROUP BY city_id
), hot AS (
    SELECT *, obs_date - row_number() OVER (PARTITION BY city_id ORDER BY obs_date)::INTEGER AS run
    FROM daily JOIN thresholds USING (city_id)
    WHERE avgtemperature > threshold
)
SELECT city_id, min(obs_date) AS start_date, max(obs_date) AS end_date,
       count(*)::INTEGER AS day_count, max(avgtemperature) AS peak, threshold
FROM hot
GROUP BY city_id, run, threshold
HAVING day_count >= 3
