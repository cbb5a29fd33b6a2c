-- The stretches of dates without a value between two values of a city.
SELECT city_id, obs_date + 1 AS gap_start,
       lead(obs_date) OVER (PARTITION BY city_id ORDER BY obs_date) - 1 AS gap_end,
       (gap_end - obs_date)::INTEGER AS day_count
FROM ({{daily_values}})
QUALIFY day_count > 0
