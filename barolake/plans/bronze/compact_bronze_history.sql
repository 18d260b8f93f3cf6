SELECT landing_id, location_name, hour_time, update_date, update_hour,
       temp_c, pressure_mb, precip_mm, humidity, count(*) OVER same_reading AS n_merged
FROM bronze_history
WINDOW same_reading AS (
    PARTITION BY location_name, hour_time,
                 CASE WHEN location_name IS NULL OR hour_time IS NULL THEN landing_id END
)
QUALIFY row_number() OVER (same_reading ORDER BY landing_id DESC) = 1
