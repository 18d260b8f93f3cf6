SELECT location_name, hour_time, temp_c, count(*) OVER peers AS n_peers,
       CASE WHEN n_peers >= 3 THEN median(temp_c) OVER peers END AS normal_temp_c,
       temp_c - normal_temp_c AS anomaly_c
FROM readings
WHERE good_temp IS NOT NULL
WINDOW peers AS (PARTITION BY location_name, hour(hour_time))
