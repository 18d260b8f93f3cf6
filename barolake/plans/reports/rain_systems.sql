-- A band of latitude is 11 km high, so linked readings lie in the same or adjacent bands and hours.
WITH RECURSIVE wet AS (
    SELECT landing_id, location_name, hour_time, precip_mm,
           radians(location_lat) AS lat, radians(location_lon) AS lon,
           floor(location_lat * 10) AS band, date_trunc('hour', hour_time) AS slot
    FROM readings
    WHERE good_precip > 0 AND on_globe
),
around AS (
    SELECT * REPLACE (slot + to_hours(unnest([-1, 0, 1])) AS slot)
    FROM (SELECT * REPLACE (band + unnest([-1, 0, 1]) AS band) FROM wet)
),
links AS MATERIALIZED (
    SELECT a.landing_id AS origin, b.landing_id AS target
    FROM wet a JOIN around b USING (band, slot)
    WHERE abs(epoch_us(a.hour_time) - epoch_us(b.hour_time)) <= 3600000000
        AND 2 * 6371000 * asin(least(1, sqrt(
            sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2
        ))) < 5000.5
),
labelled(landing_id, system_id) USING KEY (landing_id) AS (
    SELECT landing_id, landing_id FROM wet
    UNION ALL
    SELECT target, min(changed.system_id)
    FROM labelled changed
    JOIN links ON origin = changed.landing_id
    JOIN recurring.labelled known
        ON known.landing_id = target AND changed.system_id < known.system_id
    GROUP BY target
)
SELECT system_id, min(hour_time) AS first_time, max(hour_time) AS last_time, count(*) AS n_readings,
       count(DISTINCT location_name) AS n_locations, max(precip_mm) AS peak_precip_mm
FROM wet JOIN labelled USING (landing_id)
GROUP BY system_id
