SELECT id, location_name, updated_at, batch_hour,
       max(updated_at) OVER (
           ORDER BY batch_hour RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING
       ) AS mark_met,
       CASE WHEN updated_at IS NULL THEN 'null_time'
            WHEN updated_at = mark_met THEN 'at_mark'
            WHEN updated_at < mark_met THEN 'before_mark' END AS reason
FROM (SELECT *, date_trunc('hour', requested_at) AS batch_hour FROM source_observations)
WHERE batch_hour IS NOT NULL
QUALIFY reason IS NOT NULL
