WITH checked AS (
    SELECT endpoint, request_id,
           bool_or(item_time IS NULL) AS has_bad_time,
           bool_or(list_count(item ->> ['temp_c', 'pressure_mb', 'precip_mm', 'humidity'])
                   > list_count([temp_c, pressure_mb, precip_mm, humidity])) AS has_bad_measure
    FROM items
    GROUP BY endpoint, request_id
)
SELECT endpoint, request_id, run_utc, location_id,
       CASE WHEN outcome <> 'ok' THEN outcome
            WHEN location_name IS NULL THEN 'no_name'
            WHEN has_bad_time IS NULL THEN 'no_data'
            WHEN has_bad_time THEN 'bad_time'
            WHEN has_bad_measure THEN 'bad_measure' END AS reason
FROM responses LEFT JOIN checked USING (endpoint, request_id)
WHERE reason IS NOT NULL
