WITH lake AS (
    SELECT location_name, obs_date, update_hour AS obs_hour,
           arg_max([temp_c, pressure_mb, precip_mm, humidity], landing_id) AS in_lake
    FROM clean_history
    GROUP BY ALL
),
warehouse AS (
    SELECT location_name, obs_date::DATE AS obs_date, obs_hour, count(*) - 1 AS n_surplus,
           arg_max([coalesce(if(isnan(measure), NULL, measure), -1)
                    FOR measure IN [temp_c, pressure_mb, precip_mm, humidity]], id) AS in_warehouse
    FROM warehouse_history
    GROUP BY ALL
)
SELECT location_name, obs_date,
       count(*) FILTER (in_lake = in_warehouse) AS n_equal,
       count(*) FILTER (in_lake <> in_warehouse) AS n_different,
       count(*) FILTER (in_warehouse IS NULL) AS n_lake_only,
       count(*) FILTER (in_lake IS NULL) AS n_warehouse_only,
       coalesce(sum(n_surplus), 0)::BIGINT AS n_surplus
FROM lake FULL JOIN warehouse USING (location_name, obs_date, obs_hour)
WHERE location_name IS NOT NULL AND obs_date <> DATE '1900-01-01' AND obs_hour IS NOT NULL
GROUP BY location_name, obs_date
