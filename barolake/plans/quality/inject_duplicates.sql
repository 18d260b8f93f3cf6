WITH originals AS (
    SELECT landing_id, false AS is_copy, location_name, location_region, location_country,
           location_localtime, location_lat, location_lon, current_condition_text
    FROM bronze_current
)
FROM originals
UNION ALL
SELECT * REPLACE (true AS is_copy)
FROM (SELECT DISTINCT ON (landing_id) * FROM originals)
QUALIFY row_number() OVER (ORDER BY md5('1|' || landing_id)[:8], landing_id)
    <= round_even(count(*) OVER () / 2, 0)
