SELECT m.location_name, m.hour_time, neighbour_name, distance_m, temp_c
FROM missing_hours m
JOIN stand_ins USING (location_name)
JOIN clock_hours c ON c.location_name = neighbour_name AND c.hour_time = m.hour_time
WHERE good_temp IS NOT NULL
QUALIFY rank_no = min(rank_no) OVER (PARTITION BY m.location_name, m.hour_time)
