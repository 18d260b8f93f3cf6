WITH reports AS (
    SELECT location_name, current_last_updated AS reported,
           {region_name: location_region, country_name: location_country,
            latitude: location_lat, longitude: location_lon} AS attributes
    FROM bronze_current
    WHERE location_name IS NOT NULL AND location_region IS NOT NULL
        AND location_country IS NOT NULL AND current_last_updated IS NOT NULL
        AND location_lat BETWEEN -90 AND 90 AND location_lon BETWEEN -180 AND 180
        AND NOT isnan(location_lat + location_lon)
    QUALIFY row_number() OVER (PARTITION BY location_name, reported ORDER BY landing_id DESC) = 1
),
starts AS (
    SELECT *, row_number() OVER in_time AS position,
           count(*) OVER (PARTITION BY location_name) AS n_reports
    FROM reports
    WINDOW in_time AS (PARTITION BY location_name ORDER BY reported)
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER in_time
)
SELECT location_name, (row_number() OVER in_time)::INTEGER AS version_no, attributes.*,
       reported AS valid_from, lead(reported) OVER in_time AS valid_to,
       coalesce(lead(position) OVER in_time, n_reports + 1) - position AS n_snapshots
FROM starts
WINDOW in_time AS (PARTITION BY location_name ORDER BY reported)
