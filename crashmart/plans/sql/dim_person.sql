SELECT (row_number() OVER (ORDER BY min(src_row)))::INTEGER AS person_id, age,
       CASE WHEN age BETWEEN 0 AND 16 THEN '0-17' WHEN age BETWEEN 17 AND 24 THEN '18-25'
            WHEN age BETWEEN 25 AND 39 THEN '26-40' WHEN age BETWEEN 40 AND 64 THEN '41-65'
            WHEN age BETWEEN 65 AND 199 THEN '65+' END AS age_group,
       gender, road_user
FROM $clean_fatalities GROUP BY age, gender, road_user
