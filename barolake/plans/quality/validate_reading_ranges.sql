SELECT DISTINCT landing_id, measure_name, measure_value,
       if(measure_value < lowest, 'low', 'high') AS side, location_name, hour_time
FROM bronze_history
UNPIVOT (measure_value FOR measure_name IN (temp_c, pressure_mb, precip_mm, humidity))
JOIN (VALUES ('temp_c', -90, 60), ('pressure_mb', 850, 1100), ('precip_mm', 0, 400),
             ('humidity', 0, 100)) AS ranges(measure_name, lowest, highest) USING (measure_name)
WHERE NOT isnan(measure_value) AND measure_value NOT BETWEEN lowest AND highest
