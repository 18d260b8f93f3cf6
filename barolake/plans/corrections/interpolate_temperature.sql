WITH known AS (
    SELECT location_name, hour_time, temp_c, lead(temp_c) OVER in_time AS next_temp_c,
           date_diff('hour', hour_time, lead(hour_time) OVER in_time) AS distance
    FROM clock_hours
    WHERE good_temp IS NOT NULL
    WINDOW in_time AS (PARTITION BY location_name ORDER BY hour_time)
)
SELECT location_name, hour_time, temp_c, false AS is_filled FROM known
UNION ALL
SELECT location_name, hour_time + to_hours(step), temp_c + (next_temp_c - temp_c) * step / distance,
       true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM known WHERE distance <= 7)
