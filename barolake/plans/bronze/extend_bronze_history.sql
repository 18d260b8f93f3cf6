FROM bronze_history
UNION ALL
SELECT (SELECT coalesce(max(landing_id), 0) FROM bronze_history)
           + row_number() OVER (ORDER BY request_id, hour_pos),
       h.run_utc, h.location_name,
       document ->> '$.location.region', document ->> '$.location.country',
       TRY_CAST((document -> '$.location.lat')::VARCHAR AS DOUBLE),
       TRY_CAST((document -> '$.location.lon')::VARCHAR AS DOUBLE),
       hour_time, temp_c, pressure_mb, precip_mm, humidity, condition_text, update_date, update_hour
FROM window_hours h JOIN responses USING (endpoint, request_id)
WHERE hour_time > (FROM history_mark)
