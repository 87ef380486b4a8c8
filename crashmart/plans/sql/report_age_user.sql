WITH totals AS (
    SELECT age_group, road_user, count(*) AS total_fatalities
    FROM $person_star WHERE year = 2024
    GROUP BY GROUPING SETS ((age_group, road_user), age_group, road_user)
)
SELECT * REPLACE (ifnull(age_group, 'All Age Groups') AS age_group, ifnull(road_user, 'All Road Users') AS road_user)
    FROM totals
