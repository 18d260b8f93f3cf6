SELECT location_country AS country_name, location_region AS region_name,
       date_trunc('hour', hour_time) - to_hours(back) AS window_start,
       window_start + INTERVAL 3 HOUR AS window_end,
       count(*) AS n_rows,
       count(*) FILTER (precip_mm > 0 AND precip_mm <= 400) AS n_wet,
       avg(temp_c) FILTER (temp_c BETWEEN -90 AND 60) AS mean_temp_c,
       max(temp_c) FILTER (temp_c BETWEEN -90 AND 60) AS max_temp_c
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM (SELECT DISTINCT * FROM history_without_nan))
WHERE hour_time IS NOT NULL AND location_country IS NOT NULL AND location_region IS NOT NULL
GROUP BY country_name, region_name, window_start
