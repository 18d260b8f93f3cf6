-- The job numbers the new rows from the oldest on.
WITH candidates AS (
    SELECT location_name, update_date::TIMESTAMP AS obs_date, update_hour AS obs_hour,
           temp_c, pressure_mb, precip_mm, humidity
    FROM clean_history
    WHERE update_date IS NOT NULL AND update_hour IS NOT NULL AND length(location_name) <= 255
    QUALIFY row_number() OVER (
        PARTITION BY location_name, update_date, update_hour ORDER BY landing_id DESC
    ) = 1
)
SELECT location_name, obs_date, obs_hour,
       (SELECT coalesce(max(id), 0) FROM warehouse_history) + row_number() OVER (
           ORDER BY obs_date, obs_hour, location_name) AS id,
       temp_c, pressure_mb, precip_mm, humidity
FROM candidates ANTI JOIN warehouse_history USING (location_name, obs_date, obs_hour)
