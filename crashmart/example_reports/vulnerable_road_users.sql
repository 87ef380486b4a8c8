-- Pedestrians and cyclists killed per year and speed category.
SELECT d.year, p.road_user, r.speed_category, sum(f.fatality_count) AS deaths
FROM fact_person_fatality f
JOIN dim_person p USING (person_id)
JOIN dim_date d USING (date_id)
JOIN dim_road r USING (road_id)
WHERE p.road_user IN ('Pedestrian', 'Cyclist')
GROUP BY d.year, p.road_user, r.speed_category
ORDER BY d.year, deaths DESC;

-- The same deaths by age group and time of day, with a subtotal for each.
SELECT
    coalesce(p.age_group, 'All Age Groups') AS age_group,
    coalesce(t.time_of_day, 'All Times') AS time_of_day,
    sum(f.fatality_count) AS deaths
FROM fact_person_fatality f
JOIN dim_person p USING (person_id)
JOIN dim_time t USING (time_of_day_id)
WHERE p.road_user IN ('Pedestrian', 'Cyclist')
GROUP BY CUBE (p.age_group, t.time_of_day)
HAVING grouping(p.age_group) = 0 OR grouping(t.time_of_day) = 0
ORDER BY deaths DESC;
