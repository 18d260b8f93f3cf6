WITH failures AS (
    SELECT *, run_utc - lag(run_utc) OVER (PARTITION BY location_id ORDER BY run_utc) AS pause
    FROM responses
    WHERE endpoint = 'current.json' AND outcome <> 'ok'
)
SELECT location_id, min(run_utc) AS first_utc, max(run_utc) AS last_utc, count(*) AS n_failures,
       count(*) FILTER (http_status IS NULL) AS n_no_connection
FROM (
    SELECT *, count(*) FILTER (pause >= INTERVAL 90 MINUTE)
                  OVER (PARTITION BY location_id ORDER BY run_utc) AS outage
    FROM failures
)
GROUP BY location_id, outage
