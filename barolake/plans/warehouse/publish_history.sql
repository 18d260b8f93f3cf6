FROM warehouse_history
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM warehouse_history)
           + row_number() OVER (ORDER BY location_name),
       *
FROM silver_history
WHERE length(location_name) <= 255
