SELECT row_number() OVER (
           ORDER BY location_name NULLS LAST, local_time NULLS LAST, landing_id) AS sort_pos,
       landing_id, location_name,
       strftime(local_time, '%Y-%m-%d %H:%M:%S') AS time_text,
       strftime(local_time, '%Y-%m-%d') AS date_text,
       condition_text
FROM typed_snapshots
WHERE NOT is_fetched
