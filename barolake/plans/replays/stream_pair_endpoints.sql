SELECT s.request_id AS current_request_id, h.request_id AS history_request_id, hour_pos,
       location_id, run_utc, current_condition_text AS condition_text, current_temp_c,
       hour_time, temp_c AS hour_temp_c
FROM fetched_snapshots s JOIN window_hours h USING (location_id, run_utc)
