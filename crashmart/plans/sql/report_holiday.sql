WITH totals AS (
    SELECT holiday_id, road_type, time_of_day, count(*) AS total_fatalities
    FROM $person_star WHERE year = 2024 AND time_of_day_id + road_id IS NOT NULL AND (christmas_period OR easter_period)
    GROUP BY CUBE (holiday_id, road_type, time_of_day)
    HAVING grouping(holiday_id, road_type, time_of_day) <> 7
)
SELECT * REPLACE (ifnull(time_of_day, 'All Times') AS time_of_day, ifnull(road_type, 'All Road Types') AS road_type)
    FROM totals
