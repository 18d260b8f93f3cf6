SELECT id, location_name, requested_at, updated_at, temperature, humidity, condition_text,
       max(updated_at) OVER () AS new_mark
FROM source_observations
WHERE updated_at > (SELECT mark_value FROM ingest_marks WHERE dataset = 'source_observations')
