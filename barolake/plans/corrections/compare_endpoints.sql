WITH last_snapshots AS (
    SELECT location_id, run_utc, location_name AS current_name,
           date_trunc('hour', current_last_updated) AS current_hour,
           CASE WHEN current_temp_c BETWEEN -90 AND 60 THEN current_temp_c END AS current_c
    FROM fetched_snapshots
    WHERE location_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, run_utc ORDER BY request_id DESC) = 1
),
named_hours AS (
    SELECT r.location_id, r.run_utc, request_id, hour_pos, r.location_name AS history_name,
           date_trunc('hour', item_time) AS history_hour,
           CASE WHEN temp_c BETWEEN -90 AND 60 THEN temp_c END AS history_c
    FROM responses r LEFT JOIN items USING (endpoint, request_id)
    WHERE endpoint = 'history.json' AND r.location_name IS NOT NULL
),
compared AS (
    SELECT location_id, current_name, history_name,
           CASE WHEN current_hour = history_hour THEN current_c - history_c END AS difference
    FROM last_snapshots JOIN named_hours USING (location_id, run_utc)
    QUALIFY row_number() OVER (
        PARTITION BY location_id, run_utc
        ORDER BY coalesce(current_hour = history_hour, false) DESC, request_id DESC, hour_pos DESC
    ) = 1
)
SELECT location_id, current_name, history_name, current_name = history_name AS is_same_name,
       count(*) AS n_runs, count(difference) AS n_pairs, avg(difference) AS mean_difference_c,
       avg(abs(difference)) AS mean_abs_difference_c, max(abs(difference)) AS max_abs_difference_c
FROM compared
GROUP BY ALL
