WITH runs AS (
    SELECT run_utc,
           greatest((SELECT max(mark_value) FROM history_mark),
                    (SELECT max(hour_time) FROM window_hours w WHERE w.run_utc < r.run_utc)) AS mark
    FROM (SELECT DISTINCT run_utc FROM history_responses) r
),
lake AS (
    SELECT run_utc AS landed_utc, request_id, hour_pos, location_name, update_date AS obs_date,
           update_hour AS obs_hour, coalesce(COLUMNS('temp_c|pressure_mb|precip_mm|humidity'), -1)
    FROM window_hours JOIN runs USING (run_utc)
    WHERE hour_time > mark
    UNION ALL BY NAME
    FROM clean_history
),
loaded AS (
    SELECT *
    FROM runs JOIN lake ON landed_utc IS NULL OR landed_utc <= run_utc
    WHERE length(location_name) <= 255
    QUALIFY row_number() OVER (
        PARTITION BY run_utc, location_name
        ORDER BY obs_date DESC, obs_hour DESC, request_id DESC, hour_pos DESC, landing_id DESC
    ) = 1
)
SELECT run_utc, location_name,
       (SELECT coalesce(max(id), 0) FROM warehouse_history)
           + row_number() OVER (ORDER BY run_utc, location_name) AS id,
       obs_date::TIMESTAMP AS obs_date, obs_hour::INTEGER AS obs_hour,
       temp_c, pressure_mb, precip_mm, humidity
FROM loaded
