WITH times(dataset, time_value) AS (
    SELECT 'source_observations', updated_at FROM source_observations
    UNION ALL SELECT 'bronze_current', current_last_updated FROM bronze_current
    UNION ALL SELECT 'bronze_history', hour_time FROM bronze_history
    UNION ALL SELECT 'warehouse_current', local_time FROM warehouse_current
    UNION ALL SELECT 'reading_updates', hour_time FROM reading_updates
    -- An empty dataset is reported too.
    UNION ALL SELECT unnest(['source_observations', 'bronze_current', 'bronze_history',
                             'warehouse_current', 'reading_updates']), NULL
)
SELECT dataset, mark_value AS old_mark, max(time_value) AS proposed_mark,
       count(*) FILTER (time_value > mark_value) AS n_new,
       n_new > 0 AS has_new,
       CASE WHEN old_mark IS NULL THEN 'unknown_dataset'
            WHEN proposed_mark IS NULL THEN 'no_value'
            WHEN proposed_mark < old_mark THEN 'lower'
            WHEN proposed_mark = old_mark THEN 'equal'
            ELSE 'advanced' END AS outcome,
       if(has_new, proposed_mark, old_mark) AS new_mark
FROM times LEFT JOIN ingest_marks USING (dataset)
GROUP BY dataset, mark_value
