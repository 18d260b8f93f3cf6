SELECT landing_id, location_name, update_date, update_hour, temp_c, pressure_mb, precip_mm, humidity
FROM bronze_history
QUALIFY row_number() OVER (
    PARTITION BY location_name ORDER BY update_date DESC NULLS FIRST, landing_id DESC
) = 1
