WITH updates AS (
    SELECT location_name, hour_time, count(*) AS n_updates,
           arg_max(COLUMNS('temp_c|pressure_mb|precip_mm|humidity'), update_id)
    FROM updates_without_nan
    WHERE location_name IS NOT NULL AND hour_time IS NOT NULL
    GROUP BY location_name, hour_time
)
SELECT location_name, hour_time,
       coalesce(u.temp_c, r.temp_c) AS temp_c,
       coalesce(u.pressure_mb, r.pressure_mb) AS pressure_mb,
       coalesce(u.precip_mm, r.precip_mm) AS precip_mm,
       coalesce(u.humidity, r.humidity) AS humidity,
       coalesce(u.n_updates, 0) AS n_updates,
       CASE WHEN r.hour_time IS NULL THEN 'inserted'
            WHEN u.hour_time IS NULL THEN 'kept'
            ELSE 'updated' END AS change_kind
FROM reading_measures r FULL JOIN updates u USING (location_name, hour_time)
