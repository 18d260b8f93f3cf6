SELECT location_name, min(hour_time) AS first_hour, max(hour_time) AS last_hour,
       count(*) AS n_hours, sum(precip_mm) AS total_precip_mm, max(precip_mm) AS peak_precip_mm,
       first(hour_time ORDER BY precip_mm DESC, hour_time) AS peak_hour
FROM (
    SELECT *,
           hour_time - to_hours(row_number() OVER (PARTITION BY location_name ORDER BY hour_time))
               AS spell
    FROM clock_hours
    WHERE good_precip > 0
)
GROUP BY location_name, spell
