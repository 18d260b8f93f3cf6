-- A band of latitude is 11 km high, so all neighbours lie in the same or an adjacent one.
WITH points AS (
    SELECT location_name, hour_time, temp_c, floor(location_lat * 10) AS band,
           radians(location_lat) AS lat, radians(location_lon) AS lon
    FROM readings
    WHERE good_temp IS NOT NULL AND on_globe
),
neighbourhoods AS (
    SELECT a.location_name, hour_time, count(*) AS n, avg(b.temp_c) AS neighbour_temp_c
    FROM points a
    JOIN (SELECT * REPLACE (band + unnest([-1, 0, 1]) AS band) FROM points) b
        USING (hour_time, band)
    WHERE a.location_name <> b.location_name
        AND 2 * 6371000 * asin(least(1, sqrt(
            sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2
        ))) < 5000.5
    GROUP BY ALL
)
SELECT location_name, hour_time, temp_c, coalesce(n, 0) AS n_neighbours, neighbour_temp_c,
       temp_c - neighbour_temp_c AS difference_c
FROM points LEFT JOIN neighbourhoods USING (location_name, hour_time)
