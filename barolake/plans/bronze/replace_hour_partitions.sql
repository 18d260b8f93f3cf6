WITH slices AS (
    SELECT request_id AS source_id, true AS is_new, location_name, hour_time,
           update_date, update_hour, temp_c, pressure_mb, precip_mm, humidity
    FROM window_hours
    QUALIFY run_utc = max(run_utc) OVER (PARTITION BY update_date, update_hour)
)
FROM slices
UNION ALL
SELECT landing_id, false, location_name, hour_time,
       update_date, update_hour, temp_c, pressure_mb, precip_mm, humidity
FROM bronze_history ANTI JOIN slices USING (update_date, update_hour)
