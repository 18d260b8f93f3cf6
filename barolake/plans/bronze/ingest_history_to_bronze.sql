SELECT request_id, hour_pos, location_name, hour_time, update_date, update_hour,
       temp_c, pressure_mb, precip_mm, humidity, condition_text, max(hour_time) OVER () AS new_mark
FROM window_hours
WHERE hour_time > (FROM history_mark)
