SELECT location_country AS country_name, hour_time::DATE AS obs_date,
       (row_number() OVER (
           PARTITION BY country_name, obs_date ORDER BY max(temp_c) DESC, location_name
       ))::INTEGER AS rank_no,
       location_name, max(temp_c) AS max_temp_c,
       first(hour_time ORDER BY temp_c DESC, hour_time) AS peak_time
FROM readings
WHERE location_country IS NOT NULL AND good_temp IS NOT NULL
GROUP BY country_name, obs_date, location_name
QUALIFY rank_no <= 10
