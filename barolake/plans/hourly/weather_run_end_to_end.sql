WITH latest_hours AS (
    SELECT location_name, update_date AS obs_date, update_hour::TINYINT AS obs_hour,
           coalesce(COLUMNS('temp_c|pressure_mb|precip_mm|humidity'), -1)
    FROM window_hours
    WHERE location_name IS NOT NULL AND hour_time > (FROM history_mark)
    QUALIFY row_number() OVER (
        PARTITION BY location_name ORDER BY hour_time DESC, request_id DESC, hour_pos DESC
    ) = 1
)
SELECT *
FROM (SELECT * EXCLUDE (is_fetched, request_id) FROM latest_snapshots WHERE is_fetched)
FULL JOIN latest_hours USING (location_name)
