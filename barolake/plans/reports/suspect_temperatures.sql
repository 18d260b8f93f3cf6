WITH known AS (
    SELECT location_name, hour_time, temp_c,
           hour_time - to_hours(
               row_number() OVER (PARTITION BY location_name, temp_c ORDER BY hour_time)) AS streak
    FROM clock_hours
    WHERE good_temp IS NOT NULL
)
SELECT location_name, hour_time, temp_c, 'stuck' AS flag,
       count(*) OVER (PARTITION BY location_name, temp_c, streak) AS n_hours
FROM known
QUALIFY n_hours >= 6
UNION ALL
SELECT k.location_name, k.hour_time, k.temp_c, 'spike', 1
FROM known k
JOIN known b ON b.location_name = k.location_name AND b.hour_time = k.hour_time - INTERVAL 1 HOUR
JOIN known a ON a.location_name = k.location_name AND a.hour_time = k.hour_time + INTERVAL 1 HOUR
WHERE least(k.temp_c - b.temp_c, k.temp_c - a.temp_c) > 8
    OR greatest(k.temp_c - b.temp_c, k.temp_c - a.temp_c) < -8
