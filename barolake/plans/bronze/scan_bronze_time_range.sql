SELECT landing_id, location_name, hour_time, update_date, update_hour,
       temp_c, pressure_mb, precip_mm, humidity
FROM bronze_history
WHERE hour_time BETWEEN TIMESTAMP '2025-02-28 22:00:00' AND TIMESTAMP '2025-03-02 03:00:00'
