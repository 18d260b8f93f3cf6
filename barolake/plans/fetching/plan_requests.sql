WITH outstanding AS (
    SELECT run_utc, run_utc - INTERVAL 185 MINUTE AS window_start,
           run_utc - INTERVAL 125 MINUTE AS window_end
    FROM ingest_runs
    WHERE window_end > (FROM history_mark)
),
calls AS (
    SELECT *, 0 AS request_no, 'current.json' AS endpoint, NULL::DATE AS dt FROM outstanding
    UNION ALL
    SELECT *, 1, 'history.json', window_start::DATE FROM outstanding
    UNION ALL
    SELECT *, 2, 'history.json', window_end::DATE FROM outstanding
    WHERE window_end::DATE > window_start::DATE
)
SELECT run_utc, location_id, request_no, endpoint, q, dt, window_start, window_end
FROM calls, tracked_locations
