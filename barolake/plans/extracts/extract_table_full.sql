SELECT id, location_name, requested_at, updated_at, temperature, humidity, condition_text
FROM source_observations
