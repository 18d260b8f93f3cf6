WITH drawn AS (
    SELECT *,
           [name FOR name IN ['location_name', 'update_date', 'update_hour',
                              'temp_c', 'pressure_mb', 'precip_mm', 'humidity']
            IF ('0x' || md5('1|' || landing_id || '|' || name)[:8])::BIGINT / 2 ^ 32 < 0.02
           ] AS masked
    FROM bronze_history
)
SELECT landing_id,
       if('location_name' IN masked, NULL, location_name) AS location_name,
       if('update_date' IN masked, NULL, update_date) AS update_date,
       if('update_hour' IN masked, NULL, update_hour) AS update_hour,
       if('temp_c' IN masked, NULL, temp_c) AS temp_c,
       if('pressure_mb' IN masked, NULL, pressure_mb) AS pressure_mb,
       if('precip_mm' IN masked, NULL, precip_mm) AS precip_mm,
       if('humidity' IN masked, NULL, humidity) AS humidity,
       len(masked)::INTEGER AS n_masked
FROM drawn
