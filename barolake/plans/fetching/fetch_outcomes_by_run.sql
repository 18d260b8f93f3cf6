SELECT run_utc, endpoint,
       count(*) FILTER (outcome = 'ok') AS n_ok,
       count(*) FILTER (outcome = 'no_connection') AS n_no_connection,
       count(*) FILTER (outcome = 'http_error') AS n_http_error,
       count(*) FILTER (outcome = 'not_json') AS n_not_json,
       count(DISTINCT location_id) AS n_locations,
       n_locations - count(DISTINCT location_id) FILTER (outcome = 'ok') AS n_unanswered
FROM responses
GROUP BY run_utc, endpoint
