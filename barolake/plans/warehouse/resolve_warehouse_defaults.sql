WITH lake AS (
    SELECT location_name, update_date::TIMESTAMP AS obs_date, update_hour AS obs_hour,
           temp_c, pressure_mb, precip_mm, humidity
    FROM history_without_nan
    QUALIFY row_number() OVER (
        PARTITION BY location_name, update_date, update_hour ORDER BY landing_id DESC
    ) = 1
),
cells AS (
    FROM warehouse_history
    UNPIVOT INCLUDE NULLS (stored FOR measure_name IN (temp_c, pressure_mb, precip_mm, humidity))
)
SELECT id, location_name, obs_date, obs_hour, measure_name,
       CASE WHEN measure_name = 'temp_c' AND temp_c BETWEEN -90 AND 60 THEN temp_c
            WHEN measure_name = 'pressure_mb' AND pressure_mb BETWEEN 850 AND 1100 THEN pressure_mb
            WHEN measure_name = 'precip_mm' AND precip_mm BETWEEN 0 AND 400 THEN precip_mm
            WHEN measure_name = 'humidity' AND humidity BETWEEN 0 AND 100 THEN humidity
       END AS lake_value,
       CASE WHEN lake_value IS NULL THEN 'missing'
            WHEN lake_value = -1 THEN 'measured'
            ELSE 'recoverable' END AS verdict
FROM cells LEFT JOIN lake USING (location_name, obs_date, obs_hour)
WHERE stored IS NULL OR isnan(stored) OR stored = -1
