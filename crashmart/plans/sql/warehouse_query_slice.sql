SELECT state, year, national_road_type AS road_type, count(*) AS crashes,
       sum(number_fatalities)::BIGINT AS deaths, max(number_fatalities) AS worst_toll
FROM $clean_crashes
WHERE state IN ('NSW', 'Vic', 'Qld') AND year BETWEEN 2019 AND 2023 AND speed_limit BETWEEN 80 AND 110
  AND articulated_truck_involvement = 'True'
GROUP BY ALL
