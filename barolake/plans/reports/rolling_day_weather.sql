SELECT location_name, hour_time,
       count(*) OVER last_day AS n_readings,
       sum(good_precip) OVER last_day AS precip_24h_mm,
       min(good_temp) OVER last_day AS min_temp_24h,
       max(good_temp) OVER last_day AS max_temp_24h,
       good_pressure - pressure_before AS pressure_change_3h
FROM readings
LEFT JOIN (
    SELECT location_name, hour_time + INTERVAL 3 HOUR AS hour_time, good_pressure AS pressure_before
    FROM readings
) USING (location_name, hour_time)
WINDOW last_day AS (
    PARTITION BY location_name ORDER BY hour_time
    RANGE BETWEEN INTERVAL '23:59:59.999999' PRECEDING AND CURRENT ROW
)
