WITH newest AS (
    SELECT landing_id FROM clean_history
    QUALIFY row_number() OVER (
        PARTITION BY location_name ORDER BY obs_date DESC, obs_hour DESC, landing_id DESC
    ) = 1
),
dated AS (
    SELECT *, (run_utc - INTERVAL 3 HOUR)::DATE AS run_date FROM bronze_history
)
SELECT landing_id,
       if((SELECT max(run_date) FROM dated) - coalesce(update_date, run_date) >= 7
              AND landing_id NOT IN (FROM newest), 'archive', 'bronze') AS stored_in,
       run_utc, location_name, hour_time, update_date, update_hour,
       temp_c, pressure_mb, precip_mm, humidity
FROM dated
