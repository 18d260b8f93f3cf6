WITH attempts AS (
    SELECT endpoint, max(request_id) AS last_request_id, run_utc, location_id, dt,
           count(*) AS n_attempts, arg_max_null(http_status, request_id) AS last_status,
           bool_or(outcome = 'ok') AS answered
    FROM responses
    GROUP BY ALL
)
SELECT * EXCLUDE (answered),
       (SELECT min(later.run_utc) FROM attempts later
        WHERE later.answered AND later.run_utc > a.run_utc AND later.endpoint = a.endpoint
            AND later.location_id = a.location_id AND later.dt IS NOT DISTINCT FROM a.dt
       ) AS recovered_utc
FROM attempts a
WHERE NOT answered
