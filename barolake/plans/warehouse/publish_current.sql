FROM warehouse_current
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM warehouse_current)
           + row_number() OVER (ORDER BY location_name),
       *
FROM silver_current
WHERE greatest(length(location_name), length(region_name), length(country_name),
               length(condition_text)) <= 255
