SELECT landing_id, s.location_name, current_last_updated, current_condition_text AS condition_text,
       r.* EXCLUDE (location_name)
FROM bronze_current s
LEFT JOIN reading_measures r
    ON r.location_name = s.location_name
    AND hour_time BETWEEN current_last_updated - INTERVAL 3 HOUR AND current_last_updated
QUALIFY row_number() OVER (PARTITION BY landing_id ORDER BY hour_time DESC) = 1
