WITH conditions AS (
    SELECT DISTINCT ON (location_name)
           location_name, id AS current_id, region_name, country_name, local_time, condition_text
    FROM warehouse_current
    ORDER BY local_time DESC NULLS LAST, id DESC
),
newest_readings AS (
    SELECT DISTINCT ON (location_name) id AS history_id, * EXCLUDE (id)
    FROM warehouse_history
    ORDER BY obs_date DESC NULLS LAST, obs_hour DESC NULLS LAST, id DESC
)
FROM conditions FULL JOIN newest_readings USING (location_name)
WHERE location_name IS NOT NULL
