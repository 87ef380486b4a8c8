SELECT state, national_lga_name_2021 AS lga_name, national_road_type AS road_type, speed_limit,
       count(*) AS deaths_estimate
FROM $clean_fatalities WHERE national_lga_name_2021 <> 'Unknown'
GROUP BY state, lga_name, road_type, speed_limit
QUALIFY count(*) * 500 >= sum(count(*)) OVER ()
