SELECT age_group, road_user, count(*) AS deaths FROM $person_star WHERE year = 2024 GROUP BY ALL
