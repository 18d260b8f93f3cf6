WITH unambiguous AS (
    FROM updates_without_nan
    QUALIFY count(*) OVER (PARTITION BY location_name, hour_time) = 1
)
SELECT landing_id, b.location_name, b.hour_time,
       coalesce(u.temp_c, b.temp_c) AS temp_c,
       coalesce(u.pressure_mb, b.pressure_mb) AS pressure_mb,
       coalesce(u.precip_mm, b.precip_mm) AS precip_mm,
       coalesce(u.humidity, b.humidity) AS humidity,
       list_count([u.temp_c, u.pressure_mb, u.precip_mm, u.humidity])::INTEGER AS n_cells
FROM bronze_history b
LEFT JOIN unambiguous u
    ON b.location_name IS NOT DISTINCT FROM u.location_name
    AND b.hour_time IS NOT DISTINCT FROM u.hour_time
