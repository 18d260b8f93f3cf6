SELECT location_id,
       CASE WHEN request_id IS NULL THEN 'location_only'
            WHEN q IS NULL THEN 'hour_only'
            ELSE 'both' END AS match_kind,
       q, request_id, hour_pos, location_name, hour_time, temp_c
FROM tracked_locations FULL JOIN window_hours USING (location_id)
