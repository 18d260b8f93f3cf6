WITH batches AS (
    SELECT landing_id, run_utc,
           bool_or(location_name IS NULL) OVER (PARTITION BY run_utc) AS was_cleaned,
           location_name, region_name, country_name, local_time,
           if(isnan(location_lat), NULL, location_lat) AS latitude,
           if(isnan(location_lon), NULL, location_lon) AS longitude,
           condition_text
    FROM typed_snapshots
    WHERE NOT is_fetched
)
FROM batches WHERE NOT was_cleaned
UNION ALL
SELECT * REPLACE (coalesce(local_time, TIMESTAMP '1900-01-01') AS local_time,
                  coalesce(latitude, -1) AS latitude, coalesce(longitude, -1) AS longitude,
                  coalesce(condition_text, 'Nada') AS condition_text)
FROM batches
WHERE was_cleaned
    AND location_name IS NOT NULL AND region_name IS NOT NULL AND country_name IS NOT NULL
