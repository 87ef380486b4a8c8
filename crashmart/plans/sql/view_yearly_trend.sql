SELECT year, crash_type, speed_category, count(*) AS deaths
FROM $person_star WHERE date_id + crash_type_id + road_id IS NOT NULL GROUP BY ALL
