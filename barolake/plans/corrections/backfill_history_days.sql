WITH fetched AS (
    SELECT location_name, hour_time, temp_c, pressure_mb, precip_mm, humidity
    FROM day_hours
    WHERE location_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_name, hour_time ORDER BY request_id DESC, hour_pos DESC
    ) = 1
)
SELECT f.*, if(r.hour_time IS NULL, 'inserted', 'replaced') AS change_kind
FROM fetched f LEFT JOIN readings r USING (location_name, hour_time)
UNION ALL
SELECT *, 'kept' FROM reading_measures ANTI JOIN fetched USING (location_name, hour_time)
