-- Definitions that the statements of all jobs may use.
WITH RECURSIVE
responses AS (
    SELECT *,
           CASE WHEN http_status IS NULL THEN 'no_connection'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN document IS NULL THEN 'not_json'
                ELSE 'ok' END AS outcome,
           document ->> '$.location.name' AS location_name
    FROM (
        SELECT *,
               CASE WHEN http_status < 400 AND regexp_matches(body, '^\s*\{')
                    THEN TRY_CAST(body AS JSON) END AS document
        FROM (SELECT 'current.json' AS endpoint, * FROM current_responses
              UNION BY NAME
              SELECT 'history.json' AS endpoint, * FROM history_responses)
    )
),
-- The current object or the hour objects of each document. The JSON text of a value casts to a
-- double only if it is a number.
items AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d \d\d?:\d\d')
                THEN try_strptime(time_text, '%Y-%m-%d %H:%M') END AS item_time,
           TRY_CAST((item -> 'temp_c')::VARCHAR AS DOUBLE) AS temp_c,
           TRY_CAST((item -> 'pressure_mb')::VARCHAR AS DOUBLE) AS pressure_mb,
           TRY_CAST((item -> 'precip_mm')::VARCHAR AS DOUBLE) AS precip_mm,
           TRY_CAST((item -> 'humidity')::VARCHAR AS DOUBLE) AS humidity,
           item ->> '$.condition.text' AS condition_text
    FROM (
        SELECT endpoint, request_id, run_utc, location_id, location_name,
               unnest(listed) AS item,
               (generate_subscripts(listed, 1) - 1)::INTEGER AS hour_pos,
               item ->> if(endpoint = 'current.json', 'last_updated', 'time') AS time_text
        FROM (
            SELECT *,
                   CASE WHEN endpoint = 'history.json'
                        THEN json_extract(document, '$.forecast.forecastday[0].hour[*]')
                        WHEN (document -> '$.current')::VARCHAR NOT IN ('null', '[]')
                        THEN [json_extract(document, '$.current')] END AS listed
            FROM responses
        )
    )
),
day_hours AS (
    SELECT *, item_time AS hour_time, item_time::DATE AS update_date,
           hour(item_time)::INTEGER AS update_hour
    FROM items
    WHERE endpoint = 'history.json' AND item_time IS NOT NULL
),
window_hours AS (
    SELECT * FROM day_hours
    WHERE hour_time BETWEEN run_utc - INTERVAL 185 MINUTE AND run_utc - INTERVAL 125 MINUTE
),
history_mark AS (
    SELECT mark_value FROM ingest_marks WHERE dataset = 'history_responses'
),
fetched_snapshots AS (
    SELECT request_id, r.location_id, r.run_utc, r.location_name,
           document ->> '$.location.region' AS location_region,
           document ->> '$.location.country' AS location_country,
           TRY_CAST((document -> '$.location.lat')::VARCHAR AS DOUBLE) AS location_lat,
           TRY_CAST((document -> '$.location.lon')::VARCHAR AS DOUBLE) AS location_lon,
           document ->> '$.location.localtime' AS location_localtime,
           item_time AS current_last_updated, temp_c AS current_temp_c,
           pressure_mb AS current_pressure_mb, precip_mm AS current_precip_mm,
           humidity AS current_humidity, condition_text AS current_condition_text
    FROM responses r LEFT JOIN items USING (endpoint, request_id)
    WHERE endpoint = 'current.json' AND outcome = 'ok'
),
-- Stored and fetched snapshots under their silver names and types, before any default.
typed_snapshots AS (
    SELECT *, request_id IS NOT NULL AS is_fetched,
           location_region AS region_name, location_country AS country_name,
           CASE WHEN regexp_full_match(location_localtime, '\d{4}-\d\d-\d\d \d\d?:\d\d')
                THEN try_strptime(location_localtime, '%Y-%m-%d %H:%M') END AS local_time,
           TRY_CAST(trunc(location_lat) AS SMALLINT) AS latitude,
           TRY_CAST(trunc(location_lon) AS SMALLINT) AS longitude,
           current_condition_text AS condition_text
    FROM (FROM bronze_current UNION ALL BY NAME FROM fetched_snapshots)
),
latest_snapshots AS (
    SELECT is_fetched, request_id, location_name, region_name, country_name,
           coalesce(local_time, TIMESTAMP '1900-01-01') AS local_time,
           coalesce(latitude, -1)::SMALLINT AS latitude,
           coalesce(longitude, -1)::SMALLINT AS longitude,
           coalesce(condition_text, 'Nada') AS condition_text
    FROM typed_snapshots s
    WHERE location_name IS NOT NULL AND region_name IS NOT NULL AND country_name IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY is_fetched, location_name
        ORDER BY coalesce(s.local_time, TIMESTAMP '1900-01-01') DESC,
                 request_id DESC, landing_id DESC
    ) = 1
),
silver_current AS (
    SELECT * EXCLUDE (is_fetched, request_id) FROM latest_snapshots WHERE NOT is_fetched
),
-- NaN is always tested with isnan, because DuckDB settles comparisons from Parquet statistics,
-- which leave NaN out.
history_without_nan AS (
    SELECT * REPLACE (if(isnan(temp_c), NULL, temp_c) AS temp_c,
                      if(isnan(pressure_mb), NULL, pressure_mb) AS pressure_mb,
                      if(isnan(precip_mm), NULL, precip_mm) AS precip_mm,
                      if(isnan(humidity), NULL, humidity) AS humidity)
    FROM bronze_history
),
updates_without_nan AS (
    SELECT DISTINCT * REPLACE (if(isnan(temp_c), NULL, temp_c) AS temp_c,
                               if(isnan(pressure_mb), NULL, pressure_mb) AS pressure_mb,
                               if(isnan(precip_mm), NULL, precip_mm) AS precip_mm,
                               if(isnan(humidity), NULL, humidity) AS humidity)
    FROM reading_updates
),
clean_history AS (
    SELECT landing_id, update_date, update_hour, location_name,
           coalesce(update_date, DATE '1900-01-01') AS obs_date,
           coalesce(TRY_CAST(update_hour AS TINYINT), 0)::TINYINT AS obs_hour,
           coalesce(COLUMNS('temp_c|pressure_mb|precip_mm|humidity'), -1)
    FROM history_without_nan
    WHERE location_name IS NOT NULL
),
silver_history AS (
    SELECT * EXCLUDE (landing_id, update_date, update_hour)
    FROM clean_history
    QUALIFY row_number() OVER (
        PARTITION BY location_name ORDER BY obs_date DESC, obs_hour DESC, landing_id DESC
    ) = 1
),
-- Bronze hours with a name and a time. The good_ columns are null outside the plausible ranges.
keyed_history AS (
    SELECT *,
           CASE WHEN temp_c BETWEEN -90 AND 60 THEN temp_c END AS good_temp,
           CASE WHEN pressure_mb BETWEEN 850 AND 1100 THEN pressure_mb END AS good_pressure,
           CASE WHEN precip_mm BETWEEN 0 AND 400 THEN precip_mm END AS good_precip,
           CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS good_humidity,
           location_lat BETWEEN -90 AND 90 AND location_lon BETWEEN -180 AND 180
               AND NOT isnan(location_lat + location_lon) AS on_globe
    FROM history_without_nan
    WHERE location_name IS NOT NULL AND hour_time IS NOT NULL
),
readings AS (
    SELECT * FROM keyed_history
    QUALIFY row_number() OVER (PARTITION BY location_name, hour_time ORDER BY landing_id DESC) = 1
),
reading_measures AS (
    SELECT location_name, hour_time, temp_c, pressure_mb, precip_mm, humidity FROM readings
),
clock_hours AS (
    SELECT * FROM (SELECT * REPLACE (date_trunc('hour', hour_time) AS hour_time) FROM keyed_history)
    QUALIFY row_number() OVER (PARTITION BY location_name, hour_time ORDER BY landing_id DESC) = 1
),
missing_hours AS (
    SELECT location_name,
           unnest(generate_series(min(hour_time), max(hour_time), INTERVAL 1 HOUR)) AS hour_time
    FROM clock_hours
    GROUP BY location_name
    EXCEPT
    SELECT location_name, hour_time FROM clock_hours
),
places AS (
    SELECT location_name, radians(arg_max(location_lat, landing_id)) AS lat,
           radians(arg_max(location_lon, landing_id)) AS lon
    FROM bronze_current
    WHERE location_lat BETWEEN -90 AND 90 AND location_lon BETWEEN -180 AND 180
        AND NOT isnan(location_lat + location_lon)
    GROUP BY location_name
),
distances AS (
    SELECT a.location_name, b.location_name AS neighbour_name,
           (2 * 6371000 * asin(least(1, sqrt(
               sin((a.lat - b.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ^ 2
           ))))::BIGINT AS distance_m
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.004 AND a.lat + 0.004
    WHERE a.location_name <> b.location_name
),
stand_ins AS (
    SELECT location_name,
           (row_number() OVER (
               PARTITION BY location_name ORDER BY distance_m, neighbour_name
           ))::INTEGER AS rank_no,
           neighbour_name, distance_m
    FROM distances
    WHERE distance_m <= 25000
    QUALIFY rank_no <= 3
)
