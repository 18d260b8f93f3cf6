SELECT 'bronze_current' AS source_table, landing_id AS source_id, location_name,
       location_region AS region_name, current_last_updated AS observed_at,
       current_temp_c AS temp_c, current_pressure_mb AS pressure_mb, current_precip_mm AS precip_mm,
       current_humidity AS humidity, NULL::DOUBLE AS wind_kph,
       current_condition_text AS condition_text
FROM bronze_current
UNION ALL BY NAME
SELECT 'source_observations' AS source_table, id AS source_id, location_name,
       updated_at AS observed_at, temperature AS temp_c, humidity, condition_text
FROM source_observations
UNION ALL BY NAME
SELECT 'reading_updates' AS source_table, update_id AS source_id, location_name,
       hour_time AS observed_at, temp_c, pressure_mb, precip_mm, humidity, wind_kph
FROM reading_updates
