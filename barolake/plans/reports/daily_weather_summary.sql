SELECT location_name, obs_date, count(*) AS n_readings,
       min(good_temp) AS min_temp_c, max(good_temp) AS max_temp_c, avg(good_temp) AS mean_temp_c,
       sum(good_precip) AS total_precip_mm, avg(good_humidity) AS mean_humidity,
       first(condition_text ORDER BY n_alike DESC, condition_text) AS main_condition
FROM (
    SELECT *, hour_time::DATE AS obs_date,
           count(condition_text) OVER (PARTITION BY location_name, obs_date, condition_text)
               AS n_alike
    FROM readings
)
GROUP BY location_name, obs_date
