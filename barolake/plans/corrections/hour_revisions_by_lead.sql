WITH versions AS (
    SELECT location_name, hour_time, run_utc, temp_c, pressure_mb, precip_mm, humidity,
           run_utc = max(run_utc) OVER (PARTITION BY location_name, hour_time) AS is_final
    FROM day_hours
    WHERE location_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_name, hour_time, run_utc ORDER BY request_id DESC, hour_pos DESC
    ) = 1
),
cells AS (
    FROM versions UNPIVOT (amount FOR measure_name IN (temp_c, pressure_mb, precip_mm, humidity))
)
SELECT measure_name,
       floor((epoch_us(hour_time) - epoch_us(early.run_utc)) / 3600000000)::BIGINT + 3
           AS lead_hours,
       count(*) AS n_pairs,
       count(*) FILTER (early.amount <> late.amount) AS n_changed,
       avg(abs(early.amount - late.amount)) AS mean_abs_change,
       max(abs(early.amount - late.amount)) AS max_abs_change
FROM cells early JOIN cells late USING (location_name, hour_time, measure_name)
WHERE late.is_final AND NOT early.is_final
GROUP BY ALL
