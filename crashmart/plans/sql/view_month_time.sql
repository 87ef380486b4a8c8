SELECT CASE WHEN month BETWEEN 1 AND 12 THEN strftime(make_date(2024, month, 1), '%b') END AS month_name,
       time_of_day, count(*) AS deaths
FROM $person_star WHERE year = 2024 AND time_of_day_id IS NOT NULL GROUP BY ALL
