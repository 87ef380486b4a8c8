SELECT *, ((deaths * 20000000 + population) // nullif(2 * population, 0) * 0.01)::DECIMAL(24, 2) AS deaths_per_100k,
       deaths / sum(deaths) OVER (PARTITION BY remoteness_area) AS class_share
FROM (
    SELECT remoteness_area, road_user, count(*) AS deaths, population_2023_remoteness AS population
    FROM $person_star WHERE year = 2023 AND location_id IS NOT NULL GROUP BY ALL
)
