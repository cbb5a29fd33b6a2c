-- The daily values, and a straight line across each gap of up to seven days.
WITH daily AS ({{daily_values}}),
spans AS (
    SELECT *, lead(obs_date) OVER city - obs_date AS span, lead(avgtemperature) OVER city AS target
    FROM daily
    WINDOW city AS (PARTITION BY city_id ORDER BY obs_date)
)
SELECT *, false AS filled FROM daily
UNION ALL
SELECT city_id, obs_date + step::INTEGER, (avgtemperature * (span - step) + target * step) / span,
       true
FROM spans JOIN range(1, 8) AS steps(step) ON step < span AND span <= 8
