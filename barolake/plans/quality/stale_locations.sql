WITH locations AS (
    SELECT location_name, max(current_last_updated) AS last_updated, max(run_utc) AS last_run_utc,
           max(max(run_utc)) OVER () AS last_run,
           epoch_us(last_run - INTERVAL 3 HOUR) - epoch_us(last_updated) AS age_us
    FROM bronze_current
    GROUP BY location_name
)
SELECT location_name, last_updated, last_run_utc, age_us // 60000000 AS age_minutes,
       if(last_run_utc < last_run, 'not_fetched', 'not_refreshed') AS reason
FROM locations
WHERE location_name IS NOT NULL AND (age_us IS NULL OR age_us > 3600000000)
