WITH judged AS (
    SELECT 'current' AS dataset, location_name, landing_id,
           coalesce(local_time, TIMESTAMP '1900-01-01') AS moment, 0 AS obs_hour,
           location_name IS NULL OR region_name IS NULL OR country_name IS NULL AS dropped,
           local_time IS NULL OR latitude IS NULL OR longitude IS NULL OR condition_text IS NULL
               AS filled
    FROM typed_snapshots WHERE NOT is_fetched
    UNION ALL
    SELECT 'history', location_name, landing_id,
           coalesce(update_date, DATE '1900-01-01'), coalesce(update_hour, 0),
           location_name IS NULL,
           update_date IS NULL OR update_hour IS NULL
               OR (isnan(temp_c) OR isnan(pressure_mb) OR isnan(precip_mm) OR isnan(humidity))
                   IS NOT FALSE
    FROM bronze_history
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, location_name, dropped
                                 ORDER BY moment DESC, obs_hour DESC, landing_id DESC) = 1 AS kept
    FROM judged
)
SELECT dataset, count(landing_id) AS n_in,
       count(*) FILTER (dropped) AS n_dropped,
       count(*) FILTER (NOT dropped AND filled) AS n_filled,
       count(*) FILTER (NOT dropped AND NOT kept) AS n_superseded,
       count(*) FILTER (NOT dropped AND kept) AS n_out,
       count(*) FILTER (NOT dropped AND kept AND filled) AS n_out_filled
FROM (VALUES ('current'), ('history')) AS datasets(dataset) LEFT JOIN ranked USING (dataset)
GROUP BY dataset
