WITH windows AS (
    SELECT run_utc, run_utc - INTERVAL 185 MINUTE AS window_start,
           run_utc - INTERVAL 125 MINUTE AS window_end,
           if(window_start = date_trunc('hour', window_start), 2, 1) AS n_window_hours,
           greatest(date_diff('hour', lag(window_end) OVER (ORDER BY run_utc),
                              window_start - INTERVAL 1 MICROSECOND), 0) AS n_skipped_hours
    FROM ingest_runs
)
SELECT w.*,
       count(DISTINCT landing_id) FILTER (hour_time BETWEEN window_start AND window_end)
           AS n_in_window,
       count(DISTINCT landing_id) FILTER (hour_time < window_start) AS n_late,
       count(DISTINCT landing_id) FILTER (hour_time > window_end) AS n_early,
       count(DISTINCT landing_id) FILTER (hour_time IS NULL) AS n_timeless
FROM windows w LEFT JOIN bronze_history USING (run_utc)
GROUP BY ALL
