SELECT location_name, hour_time, request_id, update_date, update_hour,
       temp_c, pressure_mb, precip_mm, humidity
FROM window_hours
WHERE location_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY location_name, hour_time ORDER BY request_id DESC, hour_pos DESC
) = 1
