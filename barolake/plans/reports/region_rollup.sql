SELECT hour_time::DATE AS obs_date,
       CASE grouping(location_country, location_region)
            WHEN 0 THEN 'region' WHEN 1 THEN 'country' ELSE 'all' END AS group_level,
       location_country AS country_name, location_region AS region_name,
       count(*) AS n_readings, count(DISTINCT location_name) AS n_locations,
       count(*) FILTER (good_precip > 0) AS n_wet,
       min(good_temp) AS min_temp_c, max(good_temp) AS max_temp_c, avg(good_temp) AS mean_temp_c
FROM readings
GROUP BY obs_date, ROLLUP (location_country, location_region)
