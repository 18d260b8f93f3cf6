WITH last_loaded AS (
    FROM warehouse_current
    WHERE location_name IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY location_name)
),
compared AS (
    SELECT location_name, o.local_time AS old_time, n.local_time AS new_time,
           concat_ws(',',
               if(o.region_name = n.region_name, NULL, 'region_name'),
               if(o.country_name = n.country_name, NULL, 'country_name'),
               if(o.latitude = n.latitude, NULL, 'latitude'),
               if(o.longitude = n.longitude, NULL, 'longitude'),
               if(o.condition_text = n.condition_text, NULL, 'condition_text')) AS differing,
           CASE WHEN o.id IS NULL THEN 'added'
                WHEN new_time IS NULL THEN 'absent'
                WHEN differing <> '' THEN 'changed' END AS change_kind
    FROM last_loaded o FULL JOIN silver_current n USING (location_name)
)
SELECT location_name, change_kind, if(change_kind = 'changed', differing, NULL) AS changed_columns,
       old_time, new_time
FROM compared
WHERE change_kind IS NOT NULL
