WITH RECURSIVE named AS (
    SELECT DISTINCT location_id, [location_name, location_region, location_country] AS place
    FROM fetched_snapshots
    WHERE list_count(place) = 3
),
spokes AS (SELECT location_id AS a, min(location_id) OVER (PARTITION BY place) AS b FROM named),
links AS (FROM spokes UNION SELECT b, a FROM spokes),
labelled(location_id, group_id) USING KEY (location_id) AS (
    SELECT DISTINCT location_id, location_id FROM current_responses
    UNION ALL
    SELECT b, min(changed.group_id)
    FROM labelled changed
    JOIN links ON a = changed.location_id
    JOIN recurring.labelled known ON known.location_id = b AND changed.group_id < known.group_id
    GROUP BY b
)
SELECT location_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(place) AS n_places
FROM labelled LEFT JOIN named USING (location_id)
GROUP BY location_id, group_id
