SELECT location_name, request_id, region_name, country_name, local_time, latitude, longitude,
       condition_text
FROM latest_snapshots
WHERE is_fetched
