WITH totals AS (
    SELECT time_of_day, road_type, count(*) AS total_fatalities
    FROM $person_star WHERE year = 2024 AND time_of_day_id + road_id IS NOT NULL
    GROUP BY GROUPING SETS ((time_of_day, road_type), time_of_day, road_type)
)
SELECT * REPLACE (ifnull(time_of_day, 'All Times') AS time_of_day, ifnull(road_type, 'All Road Types') AS road_type)
    FROM totals
