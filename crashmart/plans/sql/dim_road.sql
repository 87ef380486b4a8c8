SELECT (row_number() OVER (ORDER BY min(src_row)))::INTEGER AS road_id, national_road_type AS road_type, speed_limit,
       CASE WHEN speed_limit <= 30 THEN 'Very Low' WHEN speed_limit <= 50 THEN 'Low'
           WHEN speed_limit <= 70 THEN 'Medium'
            WHEN speed_limit <= 100 THEN 'High' ELSE 'Very High' END AS speed_category
FROM $clean_crashes GROUP BY national_road_type, speed_limit
