WITH marks AS (
    SELECT run_utc,
           greatest(
               (FROM history_mark),
               max(max(hour_time)) OVER (
                   ORDER BY run_utc ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           ) AS mark_before
    FROM window_hours
    GROUP BY run_utc
)
SELECT request_id, hour_pos, run_utc, mark_before, location_name, hour_time,
       temp_c, pressure_mb, precip_mm, humidity
FROM window_hours JOIN marks USING (run_utc)
WHERE hour_time > mark_before
