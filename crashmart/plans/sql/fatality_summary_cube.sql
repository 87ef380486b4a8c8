SELECT grouping(year, state, road_user, age_group, speed_category)::INTEGER AS level_code,
       year, state, road_user, age_group, speed_category, count(*) AS deaths, count(DISTINCT crash_id) AS crashes
FROM $fatality_wide_table
GROUP BY CUBE (year, state, road_user, age_group, speed_category)
HAVING count(*) > 0
