SELECT landing_id, location_name, hour_time, temp_c, pressure_mb, precip_mm, humidity
FROM (SELECT DISTINCT ON (landing_id) * FROM bronze_history)
QUALIFY row_number() OVER (ORDER BY md5('1|' || landing_id)[:8], landing_id)
    <= round_even(3 * count(*) OVER () / 10, 0)
