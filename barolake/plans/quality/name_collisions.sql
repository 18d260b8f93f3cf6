SELECT location_name, location_region AS region_name, location_country AS country_name,
       count(*) OVER (PARTITION BY location_name) AS n_places,
       count(DISTINCT landing_id) AS n_rows,
       count(DISTINCT run_utc) FILTER (n_in_run > 1) AS n_shared_runs
FROM (
    SELECT *, count(DISTINCT (location_region, location_country))
                  OVER (PARTITION BY location_name, run_utc) AS n_in_run
    FROM bronze_current
    WHERE location_name IS NOT NULL AND location_region IS NOT NULL AND location_country IS NOT NULL
)
GROUP BY location_name, location_region, location_country
QUALIFY n_places > 1
