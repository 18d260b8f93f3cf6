WITH returned AS (
    SELECT request_id AS source_id, true AS is_new, * EXCLUDE (request_id, location_id)
    FROM fetched_snapshots
    WHERE location_name IS NOT NULL
    QUALIFY run_utc = max(run_utc) OVER (PARTITION BY location_name)
)
FROM returned
UNION ALL
SELECT landing_id, false, b.* EXCLUDE (landing_id)
FROM bronze_current b ANTI JOIN returned USING (location_name)
