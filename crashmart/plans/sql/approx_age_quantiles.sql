SELECT road_user, year, count(*) AS deaths,
       list_sort(list(age))[(count(*) + 9) // 10] AS age_p10,
       list_sort(list(age))[(count(*) + 1) // 2] AS age_p50,
       list_sort(list(age))[(count(*) * 9 + 9) // 10] AS age_p90
FROM $clean_fatalities WHERE age BETWEEN 0 AND 199 GROUP BY road_user, year
