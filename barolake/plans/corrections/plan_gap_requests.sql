WITH entries AS (
    SELECT location_name, arg_max(location_id, request_id) AS location_id,
           arg_max(q, request_id) AS q
    FROM fetched_snapshots JOIN tracked_locations USING (location_id)
    GROUP BY location_name
)
SELECT location_name, hour_time::DATE AS dt, count(*) AS n_missing_hours, location_id, q
FROM missing_hours LEFT JOIN entries USING (location_name)
GROUP BY ALL
