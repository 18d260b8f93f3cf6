SELECT min(id) AS id, * EXCLUDE (id), count(*) AS n_copies
FROM warehouse_history
GROUP BY ALL
