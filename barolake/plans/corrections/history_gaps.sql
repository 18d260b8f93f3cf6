SELECT *, date_diff('hour', gap_start, gap_end) + 1 AS n_hours,
       gap_end::DATE - gap_start::DATE + 1 AS n_dates
FROM (
    SELECT location_name, hour_time + INTERVAL 1 HOUR AS gap_start,
           lead(hour_time) OVER (PARTITION BY location_name ORDER BY hour_time) - INTERVAL 1 HOUR
               AS gap_end
    FROM clock_hours
)
WHERE gap_start <= gap_end
