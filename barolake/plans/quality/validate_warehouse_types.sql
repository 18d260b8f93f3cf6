WITH snapshots AS (FROM typed_snapshots WHERE NOT is_fetched),
texts AS (
    SELECT landing_id, location_name,
           unnest(['location_name', 'location_region', 'location_country',
                   'current_condition_text']) AS column_name,
           unnest([location_name, region_name, country_name, condition_text]) AS cell
    FROM snapshots
)
SELECT landing_id, column_name, if(cell IS NULL, 'required', 'too_long') AS problem, location_name
FROM texts
WHERE length(cell) > 255 OR cell IS NULL AND column_name <> 'current_condition_text'
UNION
SELECT landing_id, 'location_localtime', 'not_a_time', location_name
FROM snapshots WHERE location_localtime IS NOT NULL AND local_time IS NULL
UNION
SELECT landing_id, 'location_lat', 'overflow', location_name
FROM snapshots WHERE NOT isnan(location_lat) AND latitude IS NULL
UNION
SELECT landing_id, 'location_lon', 'overflow', location_name
FROM snapshots WHERE NOT isnan(location_lon) AND longitude IS NULL
